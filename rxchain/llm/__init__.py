"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and a thin query of
``(spark, root)`` that applies it to ``<root>/documents.parquet``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value: executors need the libraries
# they call (NumPy, pyarrow, tokenizers), but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
