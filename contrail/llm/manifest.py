"""Merkle manifest of a dataset: one root hash for all rows, and for each row a proof that it belongs.

Rows are hashed into leaves, every three neighbouring nodes into their parent, until each
group of rows has one node and the groups' nodes have one root. A level is built by a slot
pivot: conditional aggregates spread the children of a parent into one column for each slot,
and the parent is the hash of these columns. Leaving out a node's own slot gives its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut
from contrail.operators.ranking import number_rows

FANOUT = 3
SLOTS = [f"child_{k}" for k in range(FANOUT)]
# A group's row in a broadcast holds its path, up to 2 KB: 40 MB at this many.
MAX_BROADCAST_GROUPS = 20_000
# The columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*fields: Column) -> Column:
    """The SHA-256, in hexadecimal, of the fields with their lengths in bytes; a null is ``-``."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def _levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, lowest first, and the last node of each tree.

    ``nodes`` has ``tree``, ``at`` (place from 0), ``size`` (nodes of the tree) and ``hash``;
    ``largest`` is the greatest ``size``. Every level has a third of the nodes below it.
    """
    levels, tops = [], nodes.where("size = 1")
    while largest > 1:
        slots = [F.max(F.when(F.col("at") % FANOUT == k, F.col("hash"))).alias(c) for k, c in enumerate(SLOTS)]
        parents = nodes.where("size > 1").groupBy(
            "tree", F.expr(f"at div {FANOUT}").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
        nodes = cut(parents.withColumn("hash", F.sha2(F.concat_ws("", *SLOTS), 256)))
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("size = 1"), allowMissingColumns=True)
        largest = -(-largest // FANOUT)
    return levels, tops.select("tree", "hash")


def _with_path(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with ``path``: on each level up to the last node, the siblings before and after."""
    no_path = F.array().cast("array<struct<before string, after string>>")
    if not levels:
        return nodes.withColumn("path", no_path)
    run = [f"run_{k}" for k in range(FANOUT)]
    above = _with_path(levels[0], levels[1:]).select(
        F.col("tree").alias("_tree"), F.col("at").alias("_parent"), F.col("path").alias("_path"),
        *(F.col(c).alias(r) for c, r in zip(SLOTS, run)))
    slot = F.col("at") % FANOUT
    siblings = F.struct(F.concat_ws("", *(F.when(slot > k, F.col(c)) for k, c in enumerate(run))).alias("before"),
                        F.concat_ws("", *(F.when(slot < k, F.col(c)) for k, c in enumerate(run))).alias("after"))
    found = nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.expr(f"at div {FANOUT}") == F.col("_parent")), "left")
    path = F.when(F.col("_tree").isNull(), no_path).otherwise(F.concat(F.array(siblings), F.col("_path")))
    return found.withColumn("path", path).drop("_tree", "_parent", "_path", *run)


def proofs(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``path`` (siblings up to the root).

    In each group the leaves ascend by ``order``, nulls first and ties by leaf; groups ascend by
    name, null first. No group is gathered in a task: places come from a distributed sort.
    Rows without a leaf are not allowed. An empty table gives no rows.
    """
    numbered = number_rows(rows, [group, order, leaf], "_row")
    groups = cut(number_rows(numbered.groupBy(F.col(group).alias("_group")).agg(
        F.min("_row").alias("tree"), F.count(F.lit(1)).alias("size")), ["_group"], "_place"))
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = numbered.join(broadcast_if_small(groups, MAX_BROADCAST_GROUPS), F.col(group).eqNullSafe(F.col("_group")))
    placed = placed.withColumn("at", F.col("_row") - F.col("tree"))
    levels, tops = _levels(placed.select("tree", "at", "size", F.col(leaf).alias("hash")), largest or 0)
    subroots = cut(tops.join(groups.select("tree", "_place"), "tree").select(
        F.col("tree").alias("_subtree"), F.lit(0).cast("long").alias("tree"), F.col("_place").alias("at"),
        F.lit(n_groups).cast("long").alias("size"), "hash"))
    upper, top = _levels(subroots.drop("_subtree"), n_groups)
    ends = _with_path(subroots, upper).join(top.withColumnRenamed("hash", "root"), "tree").select(
        F.col("_subtree").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("path").alias("_upper_path"))
    found = _with_path(placed, levels).join(broadcast_if_small(cut(ends), MAX_BROADCAST_GROUPS), "tree")
    return found.select(*rows.columns, "subroot", "root", F.concat("path", "_upper_path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def verify_received(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Checks the text that was received for each document against the manifest of ``docs``.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row:
    ``proof_sha256`` is the hash of the siblings on the way to the root, ``folded_root`` the root
    recomputed from the row with the received text. Null fields are hashed as such, and a null
    text differs from an empty one. Rows that repeat an id have leaves of their own.
    """
    leaf = record_hash(*(F.col(c) for c in FIELDS))
    seen = record_hash(*(F.col(received if c == "text" else c) for c in FIELDS))
    rows = proofs(docs.select("doc_id", "source", leaf.alias("leaf"), seen.alias("received_leaf")))
    siblings = F.concat_ws("", F.transform("path", lambda at: F.concat(at["before"], at["after"])))
    root = folded(F.col("received_leaf"), F.col("path"))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
