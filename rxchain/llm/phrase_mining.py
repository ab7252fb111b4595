"""Phrases whose words belong together, found by Toivonen's sampling.

A phrase can be frequent only if the two phrases that lack its last or its first
word are.  A sample of the documents proposes frequent words and phrases.  One
pass over all documents then counts exactly the phrases whose parts are all
proposed: the proposals and their negative border.  Frequent phrases that nobody
proposed are failures of the border; they join the proposals, and a further pass
counts what they make possible, until a pass finds nothing new.  The result
doesn't depend on the sample.

Phrases are hashed to keys for these passes, and tasks look proposals up in a
table of bits of fixed size.  Chance hits let more phrases be counted, never
fewer.  A last pass counts the frequent phrases by their wording.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxchain.llm.corpus import read_documents, stored
from rxchain.llm.key_table import KeyTable
from rxchain.llm.token_ids import slices
from rxchain.llm.word_sets import ODD, TEXT_BYTES, lowered, mixed, span_hashes

LONGEST, MIN_COUNT, TOP = 3, 10, 2000
# A phrase goes when a longer one holds so many percent of its occurrences.
INSIDE_PERCENT = 50
SAMPLE_SHARE = 0.25
# The sample's threshold is lowered by this factor, to two at least.
LOWERED = 0.8
SPACES, PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"
SCORE_SCALE = 1_000_000
# Tasks among which the best phrases of a language are chosen first.
RANK_SLICES = 64


class PhraseText:
    """The words of some texts, A-Z in lower case, and the phrases they form."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = lowered(texts)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        inside, ends = np.ones(256, bool), np.zeros(256, bool)
        inside[list(SPACES + PIECE_ENDS)], ends[list(PIECE_ENDS)] = False, True
        inside, first = inside[self.data], np.zeros(len(self.data) + 1, bool)
        first[bounds] = True
        edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
        self.starts = np.flatnonzero(inside & (first[:-1] | (edge[:-1] == 1)))
        self.ends = np.flatnonzero(inside & (first[1:] | (edge[1:] == -1))) + 1
        pieces = np.cumsum(ends[self.data] | first[:-1])
        # Words followed by another one of the same piece.
        self.joined = pieces[self.ends[:-1] - 1] == pieces[self.starts[1:]]
        named = langs.dictionary_encode()
        self.langs, row = named.dictionary, np.searchsorted(bounds, self.starts, "right") - 1
        salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in self.langs.to_pylist()]
        self.lang = named.indices.to_numpy()[row]
        self.words = mixed(span_hashes(self.data, self.starts, self.ends) + np.array(salts, np.uint64)[self.lang])

    def phrases(self, longest: int):
        """For each length, the keys of all runs of that many words and which
        of them lie within a piece."""
        keys, valid = self.words, np.ones(len(self.words), bool)
        yield 1, keys, valid
        for length in range(2, min(longest, len(keys)) + 1):
            keys = mixed(keys[:-1] * ODD + self.words[length - 1:])
            valid = self.joined if length == 2 else valid[:-1] & valid[1:]
            yield length, keys, valid

    def wording(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that start at words ``at``."""
        words = []
        for k in range(length):
            sizes = self.ends[at + k] - self.starts[at + k]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            places = np.arange(offsets[-1]) + np.repeat(self.starts[at + k] - offsets[:-1], sizes)
            words.append(pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self.data[places])))
        return pc.binary_join_element_wise(*words, " ") if length > 1 else words[0]


def count_keys(texts: DataFrame, longest: int, proposed=None, earlier=None) -> DataFrame:
    """``length``, ``key`` and count ``n`` of phrases with up to ``longest``
    words.

    With the broadcast words of :class:`KeyTable`, longer phrases need both
    parts among ``proposed`` and not both among ``earlier``, those of the pass
    before; only a first pass counts single words.
    """
    def parts_held(table, shorter):
        held = KeyTable(table.value).hold(shorter)
        return held[:-1] & held[1:]

    def count(batches):
        for batch in slices(batches, size=TEXT_BYTES):
            shorter = None
            for length, keys, valid in PhraseText(*batch.columns).phrases(longest):
                if length > 1 and proposed:
                    valid = valid & parts_held(proposed, shorter)
                if earlier:
                    valid = valid & ~parts_held(earlier, shorter) if length > 1 else np.zeros(len(keys), bool)
                shorter = keys
                found, n = np.unique(keys[valid], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), length, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], names=["length", "key", "n"])

    # Tasks have summed up their texts, and most phrases are rare: another sum before the shuffle wouldn't pay.
    counts = texts.mapInArrow(count, "length int, key long, n long").repartition("key")
    return counts.groupBy("key").agg(F.max("length").alias("length"), F.sum("n").alias("n"))


def count_wordings(texts: DataFrame, longest: int, wanted) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and exact count ``n`` of the phrases
    whose keys are ``wanted``; the empty phrase counts all words."""
    def count(batches):
        for batch in slices(batches, size=TEXT_BYTES):
            text = PhraseText(*batch.columns)
            words = np.bincount(text.lang, minlength=len(text.langs))
            found = [(text.langs, pa.array([""] * len(words)), 0, words)]
            for length, keys, valid in text.phrases(longest):
                at = np.flatnonzero(valid & KeyTable(wanted.value).hold(keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                if len(n):
                    at = at[first]
                    found.append((text.langs.take(pa.array(text.lang[at])), text.wording(at, length), length, n))
            for langs, phrases, length, n in found:
                yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(np.full(len(n), length, np.int32)), pa.array(n)],
                                                 names=["lang", "phrase", "length", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, length int, n long").groupBy("lang", "phrase").agg(
        F.max("length").alias("length"), F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                     sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of ``lang`` and ``text`` that occurs ``min_count`` times or
    more, with its exact count ``n``; the empty phrase counts all words."""
    spread = lambda proposals: texts.sparkSession.sparkContext.broadcast(proposals.words)
    least = max(2, round(min_count * sample_share * LOWERED))
    sampled = count_keys(texts.sample(sample_share, seed=1), longest - 1)
    proposed = KeyTable.of(sampled.where(F.col("n") >= least))
    found = earlier = None
    while True:
        counts = count_keys(texts, longest, spread(proposed), earlier and spread(earlier))
        counts = stored(counts.where(F.col("n") >= min_count), "phrase_keys")
        found = found | KeyTable.of(counts) if found else KeyTable.of(counts)
        border = KeyTable.of(counts.where(F.col("length") < longest))
        if border in proposed:
            break
        earlier, proposed = proposed, proposed | border
    # Different phrases may share a key by chance, so wordings are counted for the result.
    counts = count_wordings(texts, longest, spread(found))
    return stored(counts.where((F.col("n") >= min_count) | (F.col("length") == 0)), "phrase_counts")


def score_phrases(counts: DataFrame, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """Phrases of two words and more with their weakest cut.

    ``l`` and ``r`` count the parts before and after it, and ``score`` is the
    floor of a million times ``a * a / (l * r)``.  Phrases that mostly occur
    inside a longer one are left out.
    """
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")
    parts = counts.where("length > 0")
    part = lambda name, n: parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).withColumns({
        "before": F.expr("substring_index(phrase, ' ', k)"), "after": F.expr("substring_index(phrase, ' ', k - length)")})
    cuts = cuts.join(part("before", "l"), ["lang", "before"]).join(part("after", "r"), ["lang", "after"])
    # Whole-number division of decimals is exact; products may pass 64 bits.
    wide = lambda c: "cast({} as decimal(16, 0))".format(c)
    score = F.expr("({0} * {0} * {1}) div ({2} * {3})".format(wide("a"), SCORE_SCALE, wide("l"), wide("r")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("length") - m + 1), lambda i: F.array_join(F.slice(words, i, m), " "))))
    longer = phrases.where("length > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    return weakest.join(longer, ["lang", "phrase"], "left").where(kept).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP,
                 sample_share: float = SAMPLE_SHARE, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` best phrases of each language by score, count and wording:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.

    Null texts are empty and a null language is ``und``.  Repeated rows count
    repeatedly; an empty table has no phrases; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = frequent_phrases(texts, longest, min_count, sample_share)
    scored = score_phrases(counts).join(counts.where("length = 0").select("lang", "n"), "lang")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases may be many, so the best of each slice are found first.
    piece = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", piece).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of two and three words of each language."""
    return mine_phrases(read_documents(spark, root))
