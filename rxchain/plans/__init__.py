"""Jobs over a folder of tables: each function takes ``(spark, root)``.

``root`` is a folder holding the tables as ``<name>.parquet``.  The functions
read what they need, chain the operators and return a DataFrame; jobs that
also write tables say so and write under :func:`rxchain.session.work_dir`.
"""
