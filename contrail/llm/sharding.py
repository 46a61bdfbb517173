"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Every shard owns several arcs of the hash ring and takes the documents that hash into them. A
shard takes no more than its bound; what overflows goes on clockwise to the next arc whose
shard has room. So loads are balanced exactly, while a change in the number of shards moves
little more than the documents that it has to.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.texts import id_and_text
from contrail.operators.lineage import cut

RING = 1 << 32


@dataclass
class Run:
    """Documents ``first`` to ``first + count - 1`` of an arc and where they go."""

    arc: int
    first: int
    count: int
    shard: int
    slot: int


def ring(shards: int, points_each: int) -> list[tuple[int, int]]:
    """(end of arc, shard) around the ring, in order; shards keep their points as others come and go."""
    points = {xxhash.xxh32_intdigest(f"{s}:{k}"): s for s in range(shards) for k in range(points_each)}
    return sorted(points.items())


def assign(arc_counts: dict[int, int], owners: list[int]) -> list[Run]:
    """Where the documents of each arc go, with shard sizes at most one apart.

    Owners take their own documents first; then each arc's overflow walks on clockwise.
    """
    shards, total = max(owners) + 1, sum(arc_counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    size = list(room)
    runs, left = [], []

    def take(arc: int, first: int, count: int, shard: int) -> int:
        n = min(count, room[shard])
        if n:
            runs.append(Run(arc, first, n, shard, size[shard] - room[shard]))
            room[shard] -= n
        return n

    for arc in sorted(arc_counts):
        n = take(arc, 0, arc_counts[arc], owners[arc])
        if n < arc_counts[arc]:
            left.append((arc, n))
    for arc, first in left:
        at = arc
        while first < arc_counts[arc]:
            at = (at + 1) % len(owners)
            first += take(arc, first, arc_counts[arc] - first, owners[at])
    return runs


def shard_documents(docs: DataFrame, shards: int, points_each: int = 256) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    Shard sizes, counted in documents, differ by at most one; ``slot`` numbers a shard's
    documents from 0 without gaps. ``size`` is the text's UTF-8 bytes plus 8 for the id (a null
    text has none) and ``text_crc32`` the checksum of those bytes. Only the number of documents
    on each arc reaches the driver (``shards * points_each`` numbers). Rows repeating an id hash
    alike but get slots of their own.
    """
    points = ring(shards, points_each)
    ends, owners = np.array([p for p, _ in points]), [s for _, s in points]

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, place) % len(ends))

    placed = cut(id_and_text(docs).select(
        "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RING)).alias("place")).withColumn("arc", arc_of("place")))
    runs = assign({r["arc"]: r["count"] for r in placed.groupBy("arc").count().collect()}, owners)
    goes = docs.sparkSession.createDataFrame([astuple(r) for r in runs], "run_arc int, first long, number long, shard int, run_slot long")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32")) - 1
    inside = (F.col("arc") == F.col("run_arc")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("number"))
    return placed.withColumn("rank", rank).join(F.broadcast(goes), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("run_slot") + F.col("rank") - F.col("first")).alias("slot"))
