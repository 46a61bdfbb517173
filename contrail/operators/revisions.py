"""The corrections feed: message de-duplication, latest revision per flight, merge into silver.

A flight key is (fl_date, airline_code trimmed and upper-cased, fl_number, origin,
dest). "Latest" is the greatest received_at, ties to the greater revision_id; it is
computed with ``max_by`` over a struct, a partial aggregate, so a flight with many
messages never needs its messages in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import convert
from contrail.operators.joins import held_in_memory
from contrail.operators.route_stats import curated_gold
from contrail.schema import DELAY_CAUSE_COLUMNS, FLIGHT_KEY, ROUTE_KEYS

REVISED_FIELDS = ("revision_id", "received_at", "status", "dep_delay", "arr_delay", "cancellation_code",
                  "delay_causes")
# delay_causes struct field for each silver cause column
CAUSE_FIELDS = dict(zip(DELAY_CAUSE_COLUMNS, ("carrier", "weather", "nas", "security", "late_aircraft")))


def normalize_code(col: Column) -> Column:
    """Airline code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def keyed_flights(raw: DataFrame) -> DataFrame:
    """The keys, as corrections name them, of the raw flight rows that have a whole one."""
    keys = {"fl_date": convert.real_date(F.col("FL_DATE")), "airline_code": normalize_code(F.col("AIRLINE_CODE")),
            "fl_number": F.col("FL_NUMBER").try_cast("int"), "origin": F.col("ORIGIN"), "dest": F.col("DEST")}
    return raw.select(*(key.alias(name) for name, key in keys.items())).dropna()


def messages(revisions: DataFrame) -> DataFrame:
    """One row per revision message (resends share an id and content) with a normalised key."""
    return revisions.dropDuplicates(["revision_id"]).withColumn(
        "airline_code", normalize_code(F.col("airline_code")))


def latest_per_flight(revisions: DataFrame, with_causes: bool = False) -> DataFrame:
    """Each flight key's latest revision and its number of distinct messages."""
    msgs = messages(revisions)
    fields = list(REVISED_FIELDS if with_causes else REVISED_FIELDS[:-1])
    latest = F.max_by(F.struct(*fields), F.struct("received_at", "revision_id"))
    agg = msgs.groupBy(*FLIGHT_KEY).agg(latest.alias("r"), F.count(F.lit(1)).alias("revisions"))
    return agg.select(*FLIGHT_KEY, *[F.col(f"r.{f}").alias(f) for f in fields], "revisions")


def _dec(col: Column) -> Column:
    return col.cast(T.DecimalType(18, 6))


def upsert_silver(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Cleaned rows with every row matching a latest revision updated from it.

    Matching rows take the revision's status flags, delays, cancellation code and
    delay causes; other columns and unmatched rows stay. ``latest`` has one row per
    key, so the left join never adds rows.
    """
    cols = silver.columns
    rev = latest.select(
        *[F.col(k).alias(f"_k_{k}") for k in FLIGHT_KEY],
        F.lit(True).alias("_hit"), "status", F.col("dep_delay").alias("_dep"),
        F.col("arr_delay").alias("_arr"), F.col("cancellation_code").alias("_code"),
        *[F.col("delay_causes").getField(f).alias(f"_c_{c}") for c, f in CAUSE_FIELDS.items()])
    s = silver.withColumn("_norm", normalize_code(F.col("airline_code")))
    cond = ((s.fl_date == rev._k_fl_date) & (s._norm == rev._k_airline_code)
            & (s.fl_number == rev._k_fl_number) & (s.origin == rev._k_origin) & (s.dest == rev._k_dest))
    j = s.join(held_in_memory(rev), cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = {
        "cancelled": _dec(F.when(F.col("status") == "cancelled", 1).otherwise(0)),
        "diverted": _dec(F.when(F.col("status") == "diverted", 1).otherwise(0)),
        "dep_delay": _dec(F.col("_dep")),
        "arr_delay": _dec(F.col("_arr")),
        "cancellation_code": F.col("_code"),
        **{c: _dec(F.col(f"_c_{c}")) for c in CAUSE_FIELDS},
    }
    out = []
    for c in cols:
        if c in updated:
            out.append(F.when(hit, updated[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def unmatched(latest: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest revisions whose key matches no cleaned row."""
    keys = silver.select("fl_date", normalize_code(F.col("airline_code")).alias("airline_code"),
                         "fl_number", "origin", "dest")
    return latest.join(keys, list(FLIGHT_KEY), "left_anti")


def touched_groups(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Route groups (six keys) of the cleaned rows that a revision in ``latest`` matches."""
    s = silver.withColumn("_norm", normalize_code(F.col("airline_code")))
    k = latest.select(*[F.col(c).alias(f"_k_{c}") for c in FLIGHT_KEY])
    cond = ((s.fl_date == k._k_fl_date) & (s._norm == k._k_airline_code)
            & (s.fl_number == k._k_fl_number) & (s.origin == k._k_origin) & (s.dest == k._k_dest))
    return s.join(held_in_memory(k), cond, "left_semi").select(*ROUTE_KEYS).distinct()


def null_safe_match(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def refresh_touched_gold(old_gold: DataFrame, silver: DataFrame, latest: DataFrame,
                         min_rows: int = 10, changed: DataFrame | None = None) -> DataFrame:
    """Gold after merging ``latest`` into ``silver``, recomputing only the touched groups.

    The touched groups are those of the rows matched by ``changed`` (default: all of
    ``latest``). Untouched gold rows are kept as they are; touched groups are recomputed
    from their rows with every latest revision applied. Equals a full recomputation.
    """
    touched = touched_groups(silver, latest if changed is None else changed)
    keep = old_gold.join(touched, null_safe_match(old_gold, touched, ROUTE_KEYS), "left_anti")
    affected = silver.join(touched, null_safe_match(silver, touched, ROUTE_KEYS), "left_semi")
    fresh = curated_gold(upsert_silver(affected, latest), min_rows)
    return keep.unionByName(fresh)


def orphans(revisions: DataFrame, raw_keys: DataFrame) -> DataFrame:
    """Distinct messages whose flight key equals no key in ``raw_keys``."""
    msgs = messages(revisions).select("revision_id", "received_at", *FLIGHT_KEY)
    return msgs.join(raw_keys, list(FLIGHT_KEY), "left_anti").select(
        "revision_id", "received_at", *FLIGHT_KEY)


def status_flips(revisions: DataFrame) -> DataFrame:
    """Flights whose cancelled message is immediately followed by a reinstated one.

    Only cancelled and reinstated messages are kept, ordered by (received_at,
    revision_id) within each flight; each flight's window holds its own messages only.
    """
    msgs = messages(revisions).where(F.col("status").isin("cancelled", "reinstated"))
    w = Window.partitionBy(*FLIGHT_KEY).orderBy("received_at", "revision_id")
    seq = msgs.select(*FLIGHT_KEY, "status", "received_at", "revision_id",
                      F.lead("status").over(w).alias("_next"), F.lead("received_at").over(w).alias("_next_at"))
    flips = seq.where((F.col("status") == "cancelled") & (F.col("_next") == "reinstated"))
    first = F.min_by(F.struct(F.col("received_at").alias("c"), F.col("_next_at").alias("r")),
                     F.struct("received_at", "revision_id"))
    agg = flips.groupBy(*FLIGHT_KEY).agg(first.alias("_f"), F.count(F.lit(1)).alias("flips"))
    return agg.select(*FLIGHT_KEY, F.col("_f.c").alias("cancelled_at"), F.col("_f.r").alias("reinstated_at"),
                      "flips")


def arrival_lag(revisions: DataFrame) -> DataFrame:
    """Messages per source and lag bucket (received_at minus midnight UTC of fl_date)."""
    msgs = messages(revisions)
    lag_s = F.unix_micros("received_at") / F.lit(1_000_000.0) - F.unix_date("fl_date").cast("double") * 86400.0
    day = 86400.0
    bucket = F.when(lag_s < day, "under_1d").when(lag_s < 30 * day, "1d_to_30d").otherwise("over_30d")
    return msgs.groupBy("source", bucket.alias("bucket")).agg(
        F.count_distinct("revision_id").alias("revisions"), F.max(lag_s / 3600.0).alias("max_lag_hours"))


STATE_FIELDS = ("status", "dep_delay", "arr_delay", "cancellation_code")


def state_history(revisions: DataFrame) -> DataFrame:
    """Each flight's reported states as dated periods without gaps or overlaps.

    Of a flight's messages received at the same time the greatest revision_id counts;
    neighbouring messages with the same state form one period. The last period is open.
    Each flight's windows hold its own messages only.
    """
    at_once = messages(revisions).groupBy(*FLIGHT_KEY, "received_at").agg(
        F.max_by(F.struct(*STATE_FIELDS), "revision_id").alias("state"))
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy("received_at")
    before = F.lag("state").over(flight)
    starts = at_once.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("state"))).where("NOT _same")
    until = F.lead("received_at").over(flight)
    return starts.withColumn("valid_to", until).select(
        *FLIGHT_KEY, *[F.col(f"state.{f}").alias(f) for f in STATE_FIELDS], F.col("received_at").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"))
