"""Exact de-duplication with counting quotient filters and a comparison of the texts themselves.

Each task summarises the 64-bit fingerprints of its rows in counting quotient filters. A
filter covers one segment of the fingerprint space; inside it a fingerprint splits into a
quotient (its slot) and a remainder, and remainders are stored sorted within their slot with
a count. Because the order is total, filters of the same segment merge without loss.
Fingerprints that the merged filters count more than once are only suspected copies: their
texts are then grouped by their full content, so a collision never removes a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import MAX_BROADCAST_IDS, id_and_text, lower_ascii
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut

QUOTIENT_BITS = 12
# A task hands on its filters at this many fingerprints, which bounds its memory.
FILTER_CAPACITY = 1 << 20


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, segment_bits: int) -> tuple[bytes, bytes, bytes]:
    """(slot sizes, remainders, counts) of one segment's fingerprints, repeats added up."""
    low = fingerprints & np.uint64((1 << (64 - segment_bits)) - 1)
    low, where = np.unique(low, return_inverse=True)
    total = np.bincount(where, weights=counts, minlength=len(low)).astype("<u8")
    remainder_bits = 64 - segment_bits - QUOTIENT_BITS
    slots = np.bincount((low >> np.uint64(remainder_bits)).astype(np.int64), minlength=1 << QUOTIENT_BITS)
    occupied = np.flatnonzero(slots)
    sizes = np.stack([occupied, slots[occupied]]).astype("<u4")
    return sizes.tobytes(), (low & np.uint64((1 << remainder_bits) - 1)).astype("<u8").tobytes(), total.tobytes()


def read_filter(segment: int, sizes: bytes, remainders: bytes, counts: bytes,
                segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The (fingerprints, counts) that ``build_filter`` stored."""
    slot, size = np.frombuffer(sizes, "<u4").reshape(2, -1)
    remainder_bits = np.uint64(64 - segment_bits - QUOTIENT_BITS)
    high = (np.uint64(segment) << np.uint64(QUOTIENT_BITS)) | np.repeat(slot, size).astype(np.uint64)
    return (high << remainder_bits) | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<u8")


def _filters(fingerprints: list[np.ndarray], segment_bits: int) -> pa.RecordBatch:
    found, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
    segment = (found >> np.uint64(64 - segment_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    rows = [(int(segment[a]), *build_filter(found[a:b], counts[a:b], segment_bits))
            for a, b in zip(starts, [*starts[1:], len(found)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
        names=["segment", "sizes", "remainders", "counts"])


def repeated_fingerprints(fingerprints: DataFrame, per_segment: int = 8192) -> DataFrame:
    """(fingerprint) held by more than one row of ``fingerprints`` (one column of 64-bit integers).

    ``per_segment``: fingerprints that a merge handles at a time, on average; the number of
    segments follows the number of rows. A fingerprint shared by many rows reaches a merge as
    one entry per task, not per row.
    """
    segment_bits = min(40, max(6, (fingerprints.count() // per_segment).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            n += len(held[-1])
            if n >= FILTER_CAPACITY:
                yield _filters(held, segment_bits)
                held, n = [], 0
        if n:
            yield _filters(held, segment_bits)

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        read = [read_filter(key[0], *x, segment_bits) for x in zip(parts["sizes"], parts["remainders"], parts["counts"])]
        found, where = np.unique(np.concatenate([x[0] for x in read]), return_inverse=True)
        total = np.bincount(where, weights=np.concatenate([x[1] for x in read]))
        return pd.DataFrame({"fingerprint": found[total > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(build, "segment long, sizes binary, remainders binary, counts binary")
    return filters.groupBy("segment").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the group of equal texts it belongs to and the document that stays.

    Texts are equal when identical after lower-casing A-Z. Returns (doc_id, keep_id,
    group_size, kept, text_sha256): ``keep_id`` is the largest id of the group. A null text
    counts as empty, so all empty texts form one group. Rows repeating both id and text count
    in ``group_size`` and share ``kept``. A row without an id is kept only where no row of its
    group has one.
    """
    text = lower_ascii(F.col("text"))
    rows = cut(id_and_text(docs).select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")))
    suspects = cut(repeated_fingerprints(rows.select("fingerprint")))
    texts = id_and_text(docs).select("doc_id", text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    groups = (texts.join(broadcast_if_small(suspects, MAX_BROADCAST_IDS), "fingerprint", "left_semi")
              .groupBy("fingerprint", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.join(groups, ["fingerprint", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"))
