"""Documents as sets of word n-grams, and exact groups of similar sets.

Near-duplicate operators differ in how they find sets that may be similar: each
gives every set some keys, and similar sets share one.  What follows is common
to them.  Spark shuffles the keys and joins sets that share one into candidate
groups.  The whole sets of a group then meet in tasks that compare them
exactly.  A large group is cut into blocks; each block is searched by itself
and each pair of blocks only for links between the two, so no task holds more
than two blocks.  Equal sets are one node from the start.

Chance matches can chain long documents into one huge group.  So a group of
several blocks is first divided by sketches of its sets, a small part of their
size, which show that most pairs can't be linked.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.components import connected_components
from rxchain.llm.corpus import small_side, stored, stored_alone
from rxchain.llm.token_ids import slices

# Hashing a text takes some 30 times its bytes, so little text is hashed at once.
TEXT_BYTES = 1 << 20
# A block holds at most about this many sets and n-grams.
BLOCK_SETS, BLOCK_GRAMS = 1000, 500_000
# The same for a block of sketches, which have one or two bits for each n-gram.
SKETCH_SETS, SKETCH_GRAMS = 8000, 32_000_000
# Sets that are looked up together.
BATCH_SETS = 32
ODD = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span ``starts`` to ``ends`` of ``data``."""
    steps = np.full(len(data) + 1, BASE, np.uint64)
    steps[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((mixed(data.astype(np.uint64) + np.uint64(77))) * np.cumprod(steps)[:-1], out=sums[1:])
    steps[1:] = pow(BASE, -1, 1 << 64)
    return mixed((sums[ends] - sums[starts]) * np.cumprod(steps)[starts])


def lowered(texts: pa.Array) -> pa.Array:
    """The texts (null: empty) with A-Z in lower case and 64-bit offsets.

    The cast comes last: pyarrow lowers a slice wrongly after it was cast.
    """
    return pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, A-Z in lower case, and the bounds of
    the texts among them."""
    words = pc.ascii_split_whitespace(lowered(texts))
    bounds, words = words.offsets.to_numpy(), words.values
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:ends[-1] if len(ends) else 0]
    hashes = span_hashes(data, ends[:-1], ends[1:])
    # Empty strings before and after outer white space are no words.
    real = ends[1:] > ends[:-1]
    return hashes[real], np.concatenate([[0], np.cumsum(real)])[bounds]


def ngram_sets(texts: pa.Array, n: int):
    """The sorted set of n-gram hashes of each text; fewer words than ``n``
    form one n-gram, and no words none."""
    words, bounds = word_hashes(texts)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = mixed(grams + words[k:k + len(grams)])
    for first, last in itertools.pairwise(bounds.tolist()):
        if last - first >= n:
            yield np.unique(grams[first:last - n + 1])
        else:
            short = np.full(min(1, last - first), 1, np.uint64)
            for word in words[first:last]:
                short = mixed(short * ODD + word)
            yield short


def set_id(grams: np.ndarray) -> int:
    """One integer for a set, equal for equal sets."""
    total = int(mixed(grams + ODD).sum(dtype=np.uint64))
    return int.from_bytes((total * int(ODD) + len(grams)).to_bytes(17, "little")[:8], "little", signed=True)


def sketch(grams: np.ndarray) -> np.ndarray:
    """The size of a set, and whether an odd number of its n-grams falls on
    each of some places (64 or more, a power of two, as bits)."""
    places = max(64, 1 << len(grams).bit_length())
    hits = np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.concatenate([np.array([len(grams)], np.uint64), np.packbits(hits.astype(np.uint8) & 1, bitorder="little").view(np.uint64)])


def connect_sketches(sketches: list[np.ndarray], second: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of one in its group, where all pairs that may be
    linked are in one group.

    Each n-gram that only one of two sets has changes one place, so linked sets
    differ in few places.  ``second`` is that of :func:`connect`.
    """
    order = np.argsort(second, kind="stable")
    # Halves of a sketch laid over each other are the sketch with half the places.
    width = min(map(len, sketches)) - 1
    places = np.stack([np.bitwise_xor.reduce(sketches[i][1:].reshape(-1, width), axis=0) for i in order], axis=1)
    sizes, label = np.array([int(sketches[i][0]) for i in order]), np.arange(len(order))
    firsts = len(order) - np.count_nonzero(second)
    for i in range(firsts):
        start = firsts if firsts < len(order) else i + 1
        differ = np.bitwise_count(places[:, start:] ^ places[:, i, None]).sum(axis=0, dtype=np.int64)
        near = np.flatnonzero((100 + percent) * differ <= (100 - percent) * (sizes[start:] + sizes[i]))
        groups = np.unique(label[np.append(near + start, i)])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    found = np.empty(len(order), np.int64)
    found[order] = order[label]
    return found


def connect(sets: list[np.ndarray], second: np.ndarray, percent: int, index) -> np.ndarray:
    """For each set, the number of a set that links connect it with.

    ``second`` marks the sets of a second block; if there are any, only links
    between the two blocks are searched.  ``index(sets, members, size,
    percent)`` prepares members for lookup, with n-grams numbered below
    ``size``; its ``partners(queries)`` gives the linked pairs (query, member).
    A set stays in the index until its own lookup, as a link between two found
    sets may join their groups.  Found sets leave it early only while all of them
    are in one group.
    """
    bounds = np.cumsum([0, *map(len, sets)])
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = [codes[a:b].astype(np.int32) for a, b in itertools.pairwise(bounds)]
    label, waiting, found = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(len(sets), bool)
    across, held, queue = bool(second.any()), [None, None], []

    def root(i):
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for side in itertools.cycle([False, True]):
        batch = [i for i in queue if second[i] == side][:BATCH_SETS]
        if not queue and not side:
            # Any link between blocks has an end in the first one.
            batch = np.flatnonzero(waiting & ~second)[:BATCH_SETS].tolist()
            if not batch:
                return np.array([root(i) for i in range(len(sets))])
        if not batch:
            continue
        other = side != across
        wanted = waiting & (second == other)
        if len({root(i) for i in queue}) == 1:
            wanted &= ~found
        taken = set(batch)
        queue = [i for i in queue if i not in taken]
        if held[other] is None or 2 * np.count_nonzero(wanted) <= held[other][0]:
            members = np.flatnonzero(wanted)
            held[other] = len(members), index(sets, members, len(known), percent) if len(members) else None
        waiting[batch] = False
        if held[other][1] is None:
            continue
        for query, member in zip(*held[other][1].partners([sets[i] for i in batch])):
            if wanted[member]:
                a, b = sorted((root(batch[query]), root(member)))
                label[b] = a
                if waiting[member] and not found[member]:
                    found[member] = True
                    queue.append(int(member))


def candidate_edges(keys: DataFrame) -> DataFrame:
    """Join nodes that share a key to the smallest of them."""
    def join(batches):
        key = first = None
        for batch in batches:
            found, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(found):
                continue
            starts = np.flatnonzero(np.concatenate([[found[0] != key], found[1:] != found[:-1]]))
            heads = np.concatenate([[first if first is not None else 0], nodes[starts]]).astype(np.int64)
            head = heads[np.searchsorted(starts, np.arange(len(nodes)), "right")]
            key, first = found[-1], head[-1]
            edges = np.unique(np.stack([nodes, head], 1)[nodes != head], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    return keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(join, "a long, b long")


def in_blocks(members: DataFrame, sets: int, grams: int) -> DataFrame:
    """``members`` with the number of ``blocks`` that their component is cut into."""
    blocks = F.greatest(F.count(F.lit(1)) / sets, F.sum("n_grams") / grams)
    return members.join(members.groupBy("component").agg(F.ceil(blocks).cast("int").alias("blocks")), "component")


def search_blocks(sets: DataFrame, join) -> DataFrame:
    """Edges between nodes that ``join(sets, second)`` gives the same number, for
    each block of a component and each two blocks.  ``sets`` has ``component``,
    ``blocks``, ``node`` and ``data``, an array of integers."""
    def search(batches):
        held, group = {}, None
        for batch in itertools.chain(batches, [None]):
            rows = zip(*(batch.column(c) for c in range(4))) if batch is not None else [(None,) * 4]
            for key, second, node, data in rows:
                key = key and key.as_py()
                if key != group:
                    if len(held) > 1:
                        nodes = np.array(list(held))
                        found, side = zip(*held.values())
                        labels = nodes[join(list(found), np.array(side))]
                        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels)], names=["a", "b"])
                    held, group = {}, key
                if node is not None:
                    held[node.as_py()] = np.frombuffer(data.as_py(), np.uint64), second.as_py()

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda b: F.struct(F.least(b, own).alias("i"), F.greatest(b, own).alias("j"), (b < own).alias("second")))
    groups = sets.select(F.explode(pair).alias("pair"), "component", "node", "data").select(
        F.concat_ws(" ", "component", "pair.i", "pair.j").alias("group"), "pair.second", "node", "data")
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long")


def divided(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``members`` with groups of several blocks divided by sketches; sets that
    can't be linked with any other are left out."""
    sized = stored(in_blocks(members, BLOCK_SETS, BLOCK_GRAMS), "candidate_blocks")
    large = sized.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return members
    # Linked sets are in the same or neighbouring classes of sizes, so each set
    # is filed with its own class and with the one below.
    size_class = F.floor(F.log("n_grams") / (-math.log(min(percent, 99) / 100) * (1 + 1e-6)))
    filed = large.withColumn("class", F.explode(F.array(size_class, size_class - 1))).withColumn(
        "component", F.concat_ws(" ", "component", "class"))
    sketches = in_blocks(filed, SKETCH_SETS, SKETCH_GRAMS).join(
        nodes.select("node", "id", F.col("sketch").alias("data")), ["node", "id"])
    near = search_blocks(sketches, lambda found, second: connect_sketches(found, second, percent))
    return sized.where("blocks = 1").drop("blocks").unionByName(
        large.drop("component").join(connected_components(near), "node"))


def linked_sets(docs: DataFrame, n: int, percent: int, keys_of, index, choose=None) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (``id``, ``n_grams``, ``node``: equal for equal sets, ``sketch``) and
    ``links`` between nodes of one component.

    ``keys_of(sets)`` gives an array of keys for each set, and one of numbers
    (``part``) that ``choose`` can use to leave out rows of ``key``, ``node``, ``part``.
    """
    def describe(batches):
        for batch in slices(batches, size=TEXT_BYTES):
            sets = list(ngram_sets(batch.column(1), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets), pa.int64()),
                 pa.array([sketch(s).tobytes() for s in sets], pa.binary())], names=["id", "n_grams", "node", "sketch"])

    def file_keys(batches):
        filed = set()
        for batch in slices(batches, size=TEXT_BYTES):
            # Copies of a text are filed once in each task.
            sets = {set_id(s): s for s in ngram_sets(batch.column(1), n) if len(s)}
            sets = {node: s for node, s in sets.items() if node not in filed}
            if not sets:
                continue
            filed.update(sets)
            keys, parts = zip(*keys_of(list(sets.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(list(sets)), list(map(len, keys)))),
                 pa.array(np.concatenate(parts))], names=["key", "node", "part"])

    def whole_sets(batches):
        for batch in slices(batches, size=TEXT_BYTES):
            sets = list(ngram_sets(batch.column(1), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["id", "node", "data"])

    nodes = stored(docs.mapInArrow(describe, "id long, n_grams long, node long, sketch binary"), "ngram_nodes")
    keys = docs.mapInArrow(file_keys, "key long, node long, part long")
    candidates = connected_components(candidate_edges(choose(keys) if choose else keys.drop("part")))
    owners = nodes.groupBy("node").agg(F.min("id").alias("id"), F.max("n_grams").alias("n_grams"))
    members = stored(candidates.join(owners, "node"), "candidate_members")
    wanted = small_side(in_blocks(divided(members, nodes, percent), BLOCK_SETS, BLOCK_GRAMS).drop("n_grams"), "candidate_sets")
    texts = docs.join(wanted.select("id"), "id", "left_semi")
    sets = texts.mapInArrow(whole_sets, "id long, node long, data binary").join(wanted, ["node", "id"])
    links = search_blocks(sets, lambda found, second: connect(found, second, percent, index))
    return nodes, links


def similar_documents(docs: DataFrame, n: int, percent: int, keys_of, index,
                      id_col: str = "doc_id", text_col: str = "text", choose=None) -> DataFrame:
    """``id``, ``n_grams`` and ``component`` (smallest id) of every document,
    where links join documents whose sets share ``percent`` of their union."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).alias("text"))

    def components():
        nodes, links = linked_sets(rows, n, percent, keys_of, index, choose)
        found = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        first = small_side(found.where("n_grams > 0").groupBy("component").agg(F.min("id").alias("first")), "component_ids")
        return found.join(first, "component", "left").select(
            "id", "n_grams", F.when(F.col("n_grams") > 0, F.col("first")).otherwise(F.col("id")).alias("component"))

    return stored_alone(components, "similar_documents")
