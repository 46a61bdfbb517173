"""Near-duplicate detection: SimHash fingerprints searched through a Gray-order hierarchical index.

Two fingerprints within ``max_distance`` bits agree in at least one of ``max_distance + 1``
blocks of bits, so each distinct fingerprint is dealt once for every block to the group that
shares the block's bits. In a group the fingerprints are sorted by Gray rank, which puts
similar ones side by side, and a tree is laid over them: every node keeps the bits that all
its fingerprints share. The differing shared bits of two nodes are a lower bound for every
pair below them, so whole subtrees are skipped. A group reports only the links that join its
connected parts, never all pairs. Groups with too many fingerprints for one tree are dealt
again in the same way, by blocks of the bits that they do not share yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import LOWER_BYTES, id_and_bytes
from contrail.operators.graph import smallest_reachable
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut

HASH_SEED = 42
FANOUT = 8
# Node pairs that the search holds at once.
PAIRS_AT_ONCE = 1 << 14
# Distinct fingerprints that one tree may hold; a larger group is dealt again.
GROUP_SIZE = 2048
SHINGLES_AT_ONCE = 1 << 16


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are what white space separates, A-Z lower-cased; repeated shingles count each time,
    and a text of fewer words than a shingle is one shingle. A bit is set when it is set in
    more than half of the shingles' hashes.
    """
    words = data.translate(LOWER_BYTES).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, SHINGLES_AT_ONCE):
        part = words[a:a + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of each text as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    source = id_and_bytes(docs)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in the reflected Gray code."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """A tree over fingerprints sorted by group and Gray rank, ``FANOUT`` children to a node.

    ``levels[0]`` are the fingerprints; each level above holds, for every node, the bits that
    all fingerprints below it share (``mask``) and their values (``bits``). No node spans two
    groups, and the top level has one node for each group.
    """

    def __init__(self, group: np.ndarray, values: np.ndarray):
        self.order = np.lexsort((gray_rank(values), group))
        owner, values = group[self.order], values[self.order]
        full = np.full(len(values), np.uint64(2**64 - 1))
        self.levels = [(values, full, np.arange(len(values)), np.ones(len(values), np.int64))]
        while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
            bits, mask = self.levels[-1][:2]
            first = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
            inside = np.arange(len(owner)) - np.repeat(first, np.diff([*first, len(owner)]))
            start = np.flatnonzero(inside % FANOUT == 0)
            ones, either = np.bitwise_and.reduceat(bits, start), np.bitwise_or.reduceat(bits, start)
            shared = np.bitwise_and.reduceat(mask, start) & ~(ones ^ either)
            self.levels.append((ones & shared, shared, start, np.diff([*start, len(owner)])))
            owner = owner[start]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``order`` within ``max_distance`` bits, in bounded portions."""
        top = np.arange(len(self.levels[-1][0]))
        todo = [(len(self.levels) - 1, top, top)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                todo += [(level, a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            _, _, start, size = self.levels[level]
            i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            exists = (i < size[a][:, None]) & (j < size[b][:, None]) & ((a != b)[:, None] | (i <= j))
            a, b = (start[a][:, None] + i)[exists], (start[b][:, None] + j)[exists]
            bits, mask = self.levels[level - 1][:2]
            near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_distance
            todo.append((level - 1, a[near], b[near]))


def joining_links(group: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (member, root): links that connect the same rows as all close pairs would."""
    index = GrayIndex(group, values)
    root = np.arange(len(values))
    for a, b in index.close_pairs(max_distance):
        while len(a):
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    member = np.flatnonzero(root != np.arange(len(root)))
    return index.order[member], index.order[root[member]]


def signed(x: int) -> int:
    """A 64-bit pattern as the signed integer that Spark stores."""
    return x - (x >> 63 << 64)


def finer_masks(mask: int, blocks: int) -> list[int]:
    """``mask`` with each of ``blocks`` runs of its unset bits added in turn."""
    free = [b for b in range(64) if not mask >> b & 1]
    edges = [len(free) * k // blocks for k in range(blocks + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(edges, edges[1:])]


def dealt_groups(values: DataFrame, max_distance: int) -> DataFrame:
    """(mask, bits, fingerprint, node): groups that share the bits under a mask, ``GROUP_SIZE`` rows at most.

    Every two fingerprints within ``max_distance`` bits meet in a group. A group over the size
    is replaced by finer ones, so how often a fingerprint is copied depends on how many others
    resemble it and not on the size of the table. With few unset bits left no group can be over
    the size, which ends the search for every ``max_distance`` up to 10.
    """
    spark = values.sparkSession
    todo, masks, groups = values.withColumn("mask", F.lit(0).cast("long")), [0], []
    while masks:
        finer = spark.createDataFrame([(signed(m), signed(f)) for m in masks for f in finer_masks(m, max_distance + 1)],
                                      "mask long, finer long")
        dealt = todo.join(F.broadcast(finer), "mask").select(
            F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bits"), "fingerprint", "node")
        large = cut(dealt.groupBy("mask", "bits").count().where(F.col("count") > GROUP_SIZE).select("mask", "bits"))
        # At most (max_distance + 1) ** depth masks, whatever the number of groups.
        masks = [r["mask"] % 2**64 for r in large.select("mask").distinct().collect()]
        if masks:
            large = broadcast_if_small(large)
            todo = cut(dealt.join(large, ["mask", "bits"], "left_semi").select("fingerprint", "node", "mask"))
            dealt = dealt.join(large, ["mask", "bits"], "left_anti")
        groups.append(dealt)
    return reduce(DataFrame.unionAll, groups)


def close_links(values: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links between nodes, connecting all fingerprints within ``max_distance`` bits.

    ``values`` holds distinct (fingerprint, node) rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            ready = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            if ready:
                yield linked(rows[:, :ready])
            held = [rows[:, ready:]]
        if held:
            yield linked(np.concatenate(held, axis=1))

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum((np.diff(rows[:2], axis=1, prepend=rows[:2, :1]) != 0).any(axis=0))
        a, b = joining_links(group, rows[2].view(np.uint64), max_distance)
        return pa.RecordBatch.from_arrays([pa.array(rows[3][a]), pa.array(rows[3][b])], names=["a", "b"])

    groups = dealt_groups(values, max_distance).repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return groups.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked when their SimHash fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that links reach. ``fingerprint`` is written as
    16 hexadecimal digits. Texts without words, null ones included, have fingerprint zero and
    link like any other. Ids are integers; a row without one gets the component of its
    fingerprint and never names one.
    """
    rows = cut(fingerprints(docs, shingle_words))
    values = cut(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    reached = smallest_reachable(close_links(values.where("node IS NOT NULL"), max_distance))
    component = values.join(reached, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
