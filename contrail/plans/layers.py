"""Layer jobs: raw (bronze) -> cleaned (silver) -> route statistics (gold), per profile.

``refresh`` rebuilds a chosen subset of layers in bronze, silver, gold order on the
caller's session and stops at the first failure. The curated profile reads each
layer from the stored previous one; the direct profile computes every layer from
the raw rows and retries a failed layer once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.cleaning import nullify_tokens, silver
from contrail.operators.route_stats import gold
from contrail.schema import BRONZE_TABLE, CURATED, GOLD_TABLE, RAW_COLUMNS, SILVER_TABLE, Profile
from contrail.sources import catalog

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
RAW_DDL = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)


@dataclass(frozen=True)
class LayerTables:
    bronze: str
    silver: str
    gold: str

    def __getitem__(self, layer: str) -> str:
        return getattr(self, layer)


def tables_of(profile: Profile) -> LayerTables:
    b, s, g = profile.namespaces
    return LayerTables(f"{b}.{BRONZE_TABLE}", f"{s}.{SILVER_TABLE}", f"{g}.{GOLD_TABLE}")


def prepare_namespaces(spark: SparkSession, profile: Profile, root: str | None = None) -> LayerTables:
    """Create the profile's three namespaces if absent (under ``root`` when given)."""
    for ns in profile.namespaces:
        catalog.ensure_namespace(spark, ns, f"{root.rstrip('/')}/{ns}.db" if root else None)
    return tables_of(profile)


def load_bronze(raw: DataFrame, profile: Profile, table: str) -> int:
    """Store raw rows as text and return the row count.

    curated: drop and recreate the declared 32-column text table, missing-value tokens as
    NULL, rows appended. direct: replace the rows, keeping the table definition.
    """
    rows = raw.select(*RAW_COLUMNS)
    if profile is CURATED:
        count = catalog.replace_declared(nullify_tokens(rows), table, RAW_DDL)
    else:
        count = catalog.overwrite_rows(rows, table)
    log.info("%s raw layer %s: %d rows loaded", profile.name, table, count)
    return count


def load_silver(source: DataFrame, profile: Profile, table: str) -> int:
    """Write the profile's cleaned layer computed from raw text rows ``source``."""
    df = silver(source, profile)
    if profile is CURATED:
        return catalog.replace_table(df, table)
    return catalog.overwrite_rows(df, table)


def load_gold(source: DataFrame, profile: Profile, table: str, min_rows: int = 10) -> int:
    """Write the profile's route statistics from ``source`` (silver for curated, raw for direct)."""
    df = gold(source, profile, min_rows)
    if profile is CURATED:
        return catalog.replace_table(df, table)
    return catalog.overwrite_rows(df, table)


@dataclass
class RefreshReport:
    """Finished layers with the rows each wrote, and the raw row count."""

    finished: list[tuple[str, int]] = field(default_factory=list)
    raw_rows: int | None = None
    failed: str | None = None


def validate_layers(layers) -> list[str]:
    chosen = list(LAYERS) if layers is None else list(layers)
    unknown = [x for x in chosen if x not in LAYERS]
    if unknown:
        raise ValueError(f"unknown layer names {unknown}; choose from {list(LAYERS)}")
    return [x for x in LAYERS if x in chosen]


def refresh(spark: SparkSession, raw: DataFrame, profile: Profile, layers=None,
            tables: LayerTables | None = None, min_rows: int = 10, retries: int | None = None,
            root: str | None = None) -> RefreshReport:
    """Rebuild ``layers`` (default all) of ``profile`` in order; rerunning gives the same tables.

    Unknown layer names are rejected before anything runs. The first failure stops the
    run (after ``retries`` more attempts; default 0 for curated, 1 for direct) and is
    re-raised; layers finished before it stay and the failing layer keeps its old rows.
    """
    chosen = validate_layers(layers)
    if tables is None:
        tables = prepare_namespaces(spark, profile, root)
    if retries is None:
        retries = 0 if profile is CURATED else 1
    report = RefreshReport()

    def source_for(layer: str) -> DataFrame:
        if profile is CURATED and layer == "silver":
            return spark.table(tables.bronze)
        if profile is CURATED and layer == "gold":
            return spark.table(tables.silver)
        return raw

    jobs = {
        "bronze": lambda: load_bronze(source_for("bronze"), profile, tables.bronze),
        "silver": lambda: load_silver(source_for("silver"), profile, tables.silver),
        "gold": lambda: load_gold(source_for("gold"), profile, tables.gold, min_rows),
    }
    for layer in chosen:
        attempt = 0
        while True:
            try:
                rows = jobs[layer]()
                break
            except Exception:
                attempt += 1
                if attempt > retries:
                    report.failed = layer
                    log.error("%s %s failed; finished layers: %s", profile.name, layer, report.finished)
                    raise
                log.warning("%s %s failed, retrying", profile.name, layer)
        if layer == "bronze":
            report.raw_rows = rows
        report.finished.append((layer, rows))
        log.info("%s %s: %d rows", profile.name, layer, rows)
    return report
