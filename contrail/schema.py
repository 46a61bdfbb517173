"""Column lists, missing-value tokens and the two pipeline profiles.

The raw flight layer is 32 nullable text columns in a fixed order. The cleaned
(silver) layer and the route statistics (gold) layer come in two profiles:

* ``CURATED`` - the SQL flavour: silver is read from the stored raw layer,
  measures are exact decimals, typed rows are de-duplicated, gold hides groups
  without any arrival delay and reports diversions.
* ``DIRECT`` - the script flavour: every layer is computed from the raw rows,
  measures are 32-bit floats, raw rows are de-duplicated before conversion,
  gold counts repeats and parses dates leniently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 32 raw flight columns, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "FL_DATE", "AIRLINE", "AIRLINE_DOT", "AIRLINE_CODE", "DOT_CODE", "FL_NUMBER",
    "ORIGIN", "ORIGIN_CITY", "DEST", "DEST_CITY", "CRS_DEP_TIME", "DEP_TIME",
    "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME",
    "ARR_TIME", "ARR_DELAY", "CANCELLED", "CANCELLATION_CODE", "DIVERTED",
    "CRS_ELAPSED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "DELAY_DUE_CARRIER",
    "DELAY_DUE_WEATHER", "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The header line a conforming delivered file starts with.
EXPECTED_HEADER = ",".join(RAW_COLUMNS)

# Columns a raw row must have (not NULL) to enter the cleaned layer.
REQUIRED_COLUMNS: tuple[str, ...] = ("FL_DATE", "AIRLINE", "ORIGIN", "DEST")

# The 15 numeric measure and flag columns whose missing values may be the text NaN.
MEASURE_COLUMNS: tuple[str, ...] = (
    "DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY", "CANCELLED", "DIVERTED",
    "CRS_ELAPSED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "DELAY_DUE_CARRIER",
    "DELAY_DUE_WEATHER", "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT",
)

DELAY_CAUSE_COLUMNS: tuple[str, ...] = (
    "delay_due_carrier", "delay_due_weather", "delay_due_nas", "delay_due_security",
    "delay_due_late_aircraft",
)

# Text values the loader reads as missing: pandas' default NA tokens, matched exactly
# and case-sensitively against a whole cell. "" is the empty text.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Route statistics group keys, in output order.
ROUTE_KEYS: tuple[str, ...] = ("airline", "airline_code", "origin", "origin_city", "dest", "dest_city")

# Flight key used by the corrections feed.
FLIGHT_KEY: tuple[str, ...] = ("fl_date", "airline_code", "fl_number", "origin", "dest")

# Kinds of silver columns.
DATE, TEXT, INT, MEASURE = "date", "text", "int", "measure"


@dataclass(frozen=True)
class Profile:
    """How one flavour of the pipeline cleans and aggregates."""

    name: str
    # (output column, raw column, kind) in silver output order
    silver_columns: tuple[tuple[str, str, str], ...]
    measure_type: T.DataType
    dedup_raw_first: bool        # drop identical raw rows before converting
    dedup_typed: bool            # drop identical converted rows
    gold_has_diverted: bool
    gold_requires_arrivals: bool  # hide groups whose arrival delays are all NULL
    namespaces: tuple[str, str, str]  # bronze, silver, gold

    @property
    def silver_names(self) -> list[str]:
        return [c[0] for c in self.silver_columns]


def _silver_spec(third_line: tuple[str, ...]) -> tuple[tuple[str, str, str], ...]:
    head = [
        ("fl_date", "FL_DATE", DATE), ("airline", "AIRLINE", TEXT),
        ("airline_code", "AIRLINE_CODE", TEXT), ("fl_number", "FL_NUMBER", INT),
        ("origin", "ORIGIN", TEXT), ("origin_city", "ORIGIN_CITY", TEXT),
        ("dest", "DEST", TEXT), ("dest_city", "DEST_CITY", TEXT),
        ("crs_dep_time", "CRS_DEP_TIME", INT), ("dep_time", "DEP_TIME", MEASURE),
        ("dep_delay", "DEP_DELAY", MEASURE), ("crs_arr_time", "CRS_ARR_TIME", INT),
        ("arr_time", "ARR_TIME", MEASURE), ("arr_delay", "ARR_DELAY", MEASURE),
    ]
    middle = [(name, name.upper(), MEASURE) for name in third_line]
    tail = [(c, c.upper(), MEASURE) for c in DELAY_CAUSE_COLUMNS] + [
        ("cancelled", "CANCELLED", MEASURE), ("cancellation_code", "CANCELLATION_CODE", TEXT),
        ("diverted", "DIVERTED", MEASURE),
    ]
    return tuple(head + middle + tail)


CURATED = Profile(
    name="curated",
    silver_columns=_silver_spec(("distance", "crs_elapsed_time", "elapsed_time", "air_time")),
    measure_type=T.DecimalType(18, 6),
    dedup_raw_first=False,
    dedup_typed=True,
    gold_has_diverted=True,
    gold_requires_arrivals=True,
    namespaces=("bronze", "silver", "gold"),
)

DIRECT = Profile(
    name="direct",
    silver_columns=_silver_spec(("distance", "air_time", "elapsed_time")),
    measure_type=T.FloatType(),
    dedup_raw_first=True,
    dedup_typed=False,
    gold_has_diverted=False,
    gold_requires_arrivals=False,
    namespaces=("bronze_direct", "silver_direct", "gold_direct"),
)

PROFILES = {p.name: p for p in (CURATED, DIRECT)}

# Gold column names in output order (the diverted total only in the curated profile).
GOLD_MEASURES: tuple[tuple[str, str], ...] = (
    ("avg_dep_delay_min", "dep_delay"), ("avg_arr_delay_min", "arr_delay"),
    ("avg_distance_miles", "distance"), ("avg_carrier_delay", "delay_due_carrier"),
    ("avg_weather_delay", "delay_due_weather"), ("avg_nas_delay", "delay_due_nas"),
    ("avg_late_aircraft_delay", "delay_due_late_aircraft"),
)

SILVER_TABLE = "flights"
BRONZE_TABLE = "flights"
GOLD_TABLE = "airline_route_stats"
