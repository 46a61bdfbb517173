"""Near-duplicate embeddings, found by an epsilon grid order join.

Vectors of unit length are at least ``min_cosine`` alike exactly when they lie within a
distance epsilon. A grid with cells of that width is laid over their leading principal
dimensions, and the vectors are sorted by cell, which puts near ones side by side. The sorted
sequence is cut into pieces of a fixed size; two pieces are joined only if the boxes around
them come within epsilon, and inside a join the two intervals are halved again and again while
that holds, down to small blocks whose vectors are compared. Every vector is sent once for each
piece near its own. Vectors without any structure are near everything, so for them the
comparisons, though not the results, grow with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import smallest_reachable
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut
from contrail.operators.ranking import number_rows

# Principal dimensions that the grid and the boxes cover.
GRID_DIMENSIONS = 8
BLOCK = 256


def unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, scaled to length one, and their numbers of components.

    Shorter vectors are filled up with zeros.
    """
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    x = np.zeros((len(sizes), sizes.max(initial=0)))
    x[np.arange(x.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True), sizes


def principal_axes(vectors: DataFrame, sample_rows: int) -> dict[int, np.ndarray]:
    """For each vector length, the directions in which a sample of the vectors varies most."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample_rows).toArrow()
    if not len(sample):
        return {}
    x, sizes = unit_vectors(sample.column(0).combine_chunks())
    return {int(n): np.linalg.svd(np.cov(x[sizes == n, :n], rowvar=False, ddof=0).reshape(n, n))[0][:, :GRID_DIMENSIONS]
            for n in np.unique(sizes)}


def near_blocks(low: np.ndarray, high: np.ndarray, a: range, b: range, reach: float) -> Iterator[tuple[int, int]]:
    """(i, j), i <= j: blocks of the intervals ``a`` and ``b`` whose boxes come within ``reach``."""
    if b[-1] < a[0]:
        return
    gap = np.maximum(0, np.maximum(low[a].min(0) - high[b].max(0), low[b].min(0) - high[a].max(0)))
    if gap @ gap > reach * reach:
        return
    if len(a) == len(b) == 1:
        yield a[0], b[0]
    elif len(a) >= len(b):
        for half in (a[:len(a) // 2], a[len(a) // 2:]):
            yield from near_blocks(low, high, half, b, reach)
    else:
        for half in (b[:len(b) // 2], b[len(b) // 2:]):
            yield from near_blocks(low, high, a, half, reach)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the rows that the pairs (a, b) connect the same, smallest root."""
    while len(a):
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def _join_pieces(table: pa.Table, min_cosine: float, reach: float) -> pa.Table:
    """(row, links, root) for the rows of one or two pieces that link across or inside them."""
    table = table.sort_by("row")
    x, sizes = unit_vectors(table["embedding"].combine_chunks())
    row, piece, copies = (table[c].to_numpy() for c in ("row", "piece", "copies"))
    grid = np.stack(table["place"].to_numpy())
    second = int(np.searchsorted(piece, piece[0], "right"))  # where the second piece begins
    starts = np.concatenate([np.arange(0, second, BLOCK), np.arange(second, len(row), BLOCK)])
    low, high = np.minimum.reduceat(grid, starts), np.maximum.reduceat(grid, starts)
    ends, first = np.append(starts[1:], len(row)), -(-second // BLOCK)
    here = range(first)
    there = range(first, len(starts)) if second < len(row) else here
    links, root = np.zeros(len(row), np.int64), np.arange(len(row))
    for i, j in near_blocks(low, high, here, there, reach):
        p, q = slice(starts[i], ends[i]), slice(starts[j], ends[j])
        alike = (x[p] @ x[q].T >= min_cosine) & (sizes[p, None] == sizes[q])
        if i == j:
            alike = np.triu(alike, 1)
        a, b = np.nonzero(alike)
        if len(a):
            a, b = a + starts[i], b + starts[j]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _unite(root, a, b)
    found = links > 0
    return pa.table({"row": row[found], "links": links[found], "root": row[root[found]]})


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.95, sample_rows: int = 10_000,
                    piece_rows: int = 8192) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``, and
    ``component_id`` is the smallest id that links reach; ``kept`` marks the row that has it.
    Vectors that are null, empty, zero or hold null or non-finite components, and vectors of
    different lengths, link with nothing. Equal vectors are compared once and counted each.
    Rows that repeat an id stay apart; rows without an id take part and never name a component.

    The principal dimensions come from ``sample_rows`` vectors, which changes the speed but no
    result. A task holds two pieces of ``piece_rows`` vectors: lower it for very long vectors.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-9
    rows = vectors.select(vectors["vec_id"], vectors["embedding"])
    whole = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    distinct = cut(rows.where(whole & F.exists("embedding", lambda v: v != 0)).groupBy("embedding").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies")))
    axes = principal_axes(distinct, sample_rows)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, sizes = unit_vectors(batch.column("embedding"))
            place = np.zeros((len(sizes), GRID_DIMENSIONS))
            for n in np.unique(sizes):
                axis = axes.get(int(n), np.eye(n, GRID_DIMENSIONS))
                place[sizes == n, :axis.shape[1]] = x[sizes == n, :n] @ axis
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(place))], names=[*batch.schema.names, "place"])

    schema = f"embedding {distinct.schema['embedding'].dataType.simpleString()}, least_id long, copies long, place array<double>"
    cell = F.transform("place", lambda v: F.floor(v / reach))
    sequence = number_rows(distinct.mapInArrow(located, schema), [F.size("embedding"), cell, F.xxhash64("embedding")])
    sequence = sequence.withColumn("piece", F.expr(f"row div {piece_rows}"))

    box = [f(F.col("place")[k]).alias(f"{side}_{k}") for k in range(GRID_DIMENSIONS) for side, f in (("low", F.min), ("high", F.max))]
    boxes = cut(sequence.groupBy("piece", F.size("embedding").alias("length")).agg(*box))
    # Boxes meet on the cells of the first dimension that they and their neighbourhood cover.
    def covers(margin: int):
        return F.explode(F.sequence(F.floor(F.col("low_0") / reach) - margin, F.floor(F.col("high_0") / reach) + margin))
    a, b = boxes.withColumn("cell", covers(0)).alias("a"), boxes.withColumn("cell", covers(1)).alias("b")
    gap = [F.greatest(F.lit(0.0), F.col(f"a.low_{k}") - F.col(f"b.high_{k}"), F.col(f"b.low_{k}") - F.col(f"a.high_{k}"))
           for k in range(GRID_DIMENSIONS)]
    near = a.join(b, (F.col("a.length") == F.col("b.length")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.piece") <= F.col("b.piece")))
    pairs = near.where(sum(g * g for g in gap) <= reach * reach).select(
        F.col("a.piece").alias("first"), F.col("b.piece").alias("second")).distinct()
    sides = cut(pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("piece")))

    found = cut(sequence.join(broadcast_if_small(sides), "piece").select("first", "second", "row", "piece", "copies", "embedding", "place")
                .groupBy("first", "second").applyInArrow(lambda table: _join_pieces(table, min_cosine, reach), "row long, links long, root long"))
    reached = smallest_reachable(found.where("row <> root").select(F.col("row").alias("a"), F.col("root").alias("b")))
    linked = (sequence.select("row", "embedding", "least_id", "copies")
              .join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
              .join(reached.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = linked.join(least, "component").select(
        F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(known, F.col("embedding") == F.col("_embedding"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("_embedding").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))
