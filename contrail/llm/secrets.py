"""Secret scanning with a ledger of what has been scanned.

Texts are addressed by their content. The ledger holds one row for each content and rule
version scanned, findings or not, so a run scans only what no earlier run has seen: copies,
moved files and unchanged versions cost a hash. Findings are joined back to every document
that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.texts import id_and_text
from contrail.operators.lineage import cut


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


# Patterns of common credentials. A match of the first three that is too short is dropped.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")
# Raise it whenever RULES change: contents are then scanned anew.
RULE_VERSION = 1
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
LEDGER = f"content string, rule_version int, spans {SPANS}"


def entries(spark: SparkSession, ledger: str) -> DataFrame:
    """What the ledger in folder ``ledger`` holds for the present rules; the folder is made on first use."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)


def with_content(docs: DataFrame) -> DataFrame:
    """(doc_id, text, content), ``content`` being the text's SHA-256 address."""
    return id_and_text(docs).withColumn("content", F.sha2("text", 256))


def matches(text: Column, rule: Rule) -> Column:
    """For every match: characters since the match before, its length, and that of the rule's group.

    Matches and the texts between them alternate, so their lengths, added up, give positions.
    """
    lengths = [F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)), F.length) for g in (0, rule.group)]
    gaps = F.slice(F.transform(F.split(text, rule.pattern), F.length), 1, F.size(lengths[0]))
    return F.when(text.rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), lengths[0].alias("size"), lengths[1].alias("checked")))


def all_matches(text: Column) -> Column:
    """The matches of every rule that has any, as an array of (rank, kind, least, found)."""
    rules = F.array(*(F.struct(F.lit(rank).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                               matches(text, r).alias("found")) for rank, r in enumerate(RULES)))
    return F.filter(rules, lambda r: r["found"].isNotNull())


def placed_spans(scanned: DataFrame) -> DataFrame:
    """(content, spans) for each row of (content, matches) with secrets; spans are in order of start."""
    found = scanned.select("content", F.explode("matches").alias("r")).select(
        "content", "r.rank", "r.kind", "r.least", F.posexplode("r.found").alias("place", "m"))
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("content", "rank").orderBy("place"))
    return (found.withColumn("end", end).where("m.checked >= least")
            .select("content", F.struct((F.col("end") - F.col("m.size")).alias("start"), "rank", "kind", "end").alias("span"))
            .groupBy("content").agg(F.sort_array(F.collect_list("span")).alias("spans")))


def scan_unseen(docs: DataFrame, ledger: str) -> None:
    """Scans each distinct text that the ledger lacks under this rule version, and enters it.

    Every text is entered, with or without findings. The new rows appear together when the
    scan ends; after a failure the next run scans the same texts again.
    """
    seen = entries(docs.sparkSession, ledger).select("content")
    unseen = with_content(docs).groupBy("content").agg(F.first("text").alias("text")).join(seen, "content", "left_anti")
    scanned = cut(unseen.select("content", all_matches(F.col("text")).alias("matches")))
    (scanned.select("content").join(placed_spans(scanned), "content", "left")
     .select("content", F.lit(RULE_VERSION).alias("rule_version"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
     .write.mode("append").parquet(ledger))


def findings_by_document(docs: DataFrame, ledger: str) -> DataFrame:
    """What the ledger holds for every document.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of the first three
    kinds, the digest of their spans written as kind:start:end and joined by commas, and all
    spans in that form, sorted by start and then by the order of ``RULES``. A null text counts
    as empty; every row is reported, also rows that repeat an id.
    """
    entered = entries(docs.sparkSession, ledger).where(F.size("spans") > 0)
    # Stored first: the join can then split a content that very many documents share.
    entered = cut(entered.dropDuplicates(["content"]).select("content", "spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    written = [F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for x in (base, F.col("spans"))]
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE_KINDS]
    return (with_content(docs).select("doc_id", "content").join(entered, "content", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))
            .select("doc_id", *counts, F.sha2(written[0], 256).alias("base_sha256"), written[1].alias("spans")))
