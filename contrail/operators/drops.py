"""Delivered CSV files held as lines (path, line_no, line, delivered_at).

Parsing never gathers a file in one place: a line is split into fields on its own,
and binding fields to columns by header name needs only the file's header, joined
on path (broadcast when the header set is small enough).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import csvtext
from contrail.functions.convert import real_date
from contrail.functions.missing import nullify
from contrail.operators import audits
from contrail.operators.joins import broadcast_if_small
from contrail.schema import EXPECTED_HEADER, NA_TOKENS, RAW_COLUMNS

N_FIELDS = len(RAW_COLUMNS)
# The delivery month sits in the path: landing/flights/yyyy/mm/<file>.
_MONTH_IN_PATH = r"(?:^|/)(\d{4})/(\d{2})/[^/]*$"


def header_places(drops: DataFrame) -> DataFrame:
    """(path, places): for each raw column, its field number in the file's header, 0 if not named there.

    Case and a leading byte-order mark are ignored.
    """
    first = drops.where(F.col("line_no") == 1)
    names = F.transform(csvtext.parse_fields_keep_empty(csvtext.strip_bom(F.col("line"))), lambda f: F.upper(f))
    places = F.transform(F.array(*map(F.lit, RAW_COLUMNS)), lambda c: F.array_position(F.col("names"), c).cast("int"))
    return first.select("path", names.alias("names")).select("path", places.alias("places"))


def data_lines(drops: DataFrame) -> DataFrame:
    """Lines after each file's first line that are not empty text: the records."""
    return drops.where((F.col("line_no") > 1) & (F.col("line") != ""))


def records_by_name(drops: DataFrame, keep_source: bool = False, keep_delivery: bool = False) -> DataFrame:
    """Records bound to the 32 raw columns by their file's header names (case and BOM ignored).

    Empty fields are NULL, other text is kept exactly; missing trailing fields are NULL
    and fields the header does not name are dropped. ``keep_source`` adds source_path and
    source_line_no, ``keep_delivery`` the file's delivered_at.
    """
    source = [F.col("path").alias("source_path"), F.col("line_no").cast("int").alias("source_line_no")] if keep_source else []
    return bind_by_name(data_lines(drops), header_places(drops)).select(
        *RAW_COLUMNS, *source, *(["delivered_at"] if keep_delivery else []))


def bind_by_name(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``lines`` with their fields as the 32 raw columns, by the ``header_places`` of their files."""
    fields = lines.withColumn("_fields", csvtext.parse_fields(F.col("line")))
    # One array in column order, so that reading 32 columns from it stays a small method.
    values = F.transform("places", lambda i: F.when(i > 0, F.try_element_at("_fields", i)))
    bound = fields.join(broadcast_if_small(places), "path", "left").withColumn("_values", values)
    return bound.select(*lines.columns, *(F.col("_values")[i].alias(c) for i, c in enumerate(RAW_COLUMNS)))


def records_by_position(drops: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Records bound to the 32 raw columns by field position, ignoring the header.

    Missing trailing fields are NULL, extra fields are dropped, and a field equal to
    one of ``tokens`` (the loader's missing-value spellings) becomes NULL.
    """
    recs = data_lines(drops).select(csvtext.parse_fields_keep_empty(F.col("line")).alias("f"))
    return recs.select(*[nullify(F.try_element_at(F.col("f"), F.lit(i + 1)), tokens).alias(c)
                         for i, c in enumerate(RAW_COLUMNS)])


# Field positions (1-based) checked by the line validator.
INT_FIELDS = (6, 11, 18)
MEASURE_FIELDS = (12, 13, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32)
REQUIRED_FIELDS = (1, 2, 7, 9)


def _field_flags(pos: Column, x: Column) -> Column:
    """Bit flags for field number ``pos`` (1-based) holding text ``x``:
    4 = required but empty, 2 = not a real yyyy-mm-dd date, 1 = no number that the cleaned layer can hold."""
    missing = F.when(pos.isin(*REQUIRED_FIELDS) & (x == ""), 4).otherwise(0)
    bad_date = F.when((pos == 1) & real_date(x).isNull(), 2).otherwise(0)
    whole = x.rlike(r"^[+-]?\d+\z") & x.try_cast("int").isNotNull()
    measure = x.rlike(r"^[+-]?\d+(\.\d+)?\z") & x.try_cast("decimal(18,6)").isNotNull()
    bad_int = pos.isin(*INT_FIELDS) & ~((x == "") | whole)
    bad_measure = pos.isin(*MEASURE_FIELDS) & ~((x == "") | (x == "NaN") | measure)
    bad_num = F.when(bad_int | bad_measure, 1).otherwise(0)
    return missing.bitwiseOR(bad_date).bitwiseOR(bad_num)


def line_reason(line: Column) -> Column:
    """First reason a data line is invalid, or NULL: blank, field_count, missing_required, bad_date, bad_number.

    The fields are checked in one pass, also where a filter on the reason is moved into a scan:
    the mask of failed checks is a variable of the aggregate, not an expression to repeat.
    """
    def of_fields(failed: Column) -> Column:
        return audits.first_failed_rule([
            ("missing_required", failed.bitwiseAND(4) != 0),
            ("bad_date", failed.bitwiseAND(2) != 0),
            ("bad_number", failed.bitwiseAND(1) != 0),
        ])

    checks = F.transform(csvtext.parse_fields_keep_empty(line), lambda x, i: _field_flags(i + 1, x))
    return (F.when(line.rlike(r"^\s*$"), "blank").when(F.size(csvtext.split_fields(line)) != N_FIELDS, "field_count")
            .otherwise(F.aggregate(checks, F.lit(0), lambda failed, flags: failed.bitwiseOR(flags), of_fields)))


def classify_lines(drops: DataFrame) -> DataFrame:
    """Data lines (line_no above 1) with their ``reason`` (NULL when valid)."""
    return drops.where(F.col("line_no") > 1).withColumn("reason", line_reason(F.col("line")))


def header_issue(line: Column) -> Column:
    """How a header line differs from the expected one: none, byte_order_mark, case, order, other."""
    expected_sorted = sorted(RAW_COLUMNS)
    names = F.array_sort(F.split(F.upper(line), ","))
    same_names = names == F.array(*[F.lit(n) for n in expected_sorted])
    return (F.when(line == EXPECTED_HEADER, "none")
            .when(line.startswith(csvtext.BOM) & (csvtext.strip_bom(line) == EXPECTED_HEADER), "byte_order_mark")
            .when(F.upper(line) == EXPECTED_HEADER, "case")
            .when(same_names, "order")
            .otherwise("other"))


def file_month(path: Column) -> Column:
    """First day of the yyyy/mm month named in a landing path."""
    y = F.regexp_extract(path, _MONTH_IN_PATH, 1)
    m = F.regexp_extract(path, _MONTH_IN_PATH, 2)
    return F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd"))


def manifest(drops: DataFrame) -> DataFrame:
    """One row per delivered file: month, delivery time, lines, records, longest line, header check."""
    return drops.groupBy("path").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(1))).alias("records"),
        F.max(F.length("line")).cast("int").alias("max_line_chars"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == EXPECTED_HEADER)).alias("_h"),
    ).select("path", file_month(F.col("path")).alias("file_month"), "delivered_at", "lines", "records",
             "max_line_chars", F.coalesce(F.col("_h"), F.lit(False)).alias("header_ok"))


def late_records(drops: DataFrame) -> DataFrame:
    """Files carrying records dated before the file's month, with the count and earliest date."""
    d = real_date(F.substring_index(F.col("line"), ",", 1))
    month = file_month(F.col("path"))
    recs = drops.where(F.col("line_no") > 1).select("path", "delivered_at", d.alias("d"), month.alias("m"))
    late = recs.where(F.col("d") < F.col("m"))
    return late.groupBy("path").agg(
        F.max("m").alias("file_month"), F.count(F.lit(1)).alias("late_records"),
        F.min("d").alias("earliest_fl_date"), F.max("delivered_at").alias("delivered_at"))


def content_fingerprints(drops: DataFrame) -> DataFrame:
    """(path, delivered_at, lines, h1, h2): an order-aware digest of each file's lines.

    Each line hashes with its line number; the per-file sums of two independent 64-bit
    hashes are combined map-side, so no file is ever gathered in one task.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast(T.DecimalType(38, 0))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast(T.DecimalType(38, 0))
    return drops.groupBy("path").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def resent_files(drops: DataFrame) -> DataFrame:
    """Files whose content equals an earlier delivery, with the original of their set.

    Files with equal digests form candidate sets; the original is the earliest delivery
    (ties to the smaller path). Each candidate is then confirmed line by line against
    its original with an equi-join on (line_no, line), which spreads over all lines.
    """
    fp = content_fingerprints(drops)
    w = Window.partitionBy("lines", "h1", "h2").orderBy("delivered_at", "path")
    ranked = fp.withColumn("_first", F.first("path").over(w)).withColumn(
        "_first_at", F.first("delivered_at").over(w))
    cands = ranked.where(F.col("path") != F.col("_first")).select(
        "path", F.col("_first").alias("original_path"), "delivered_at",
        F.col("_first_at").alias("original_delivered_at"), "lines")
    a = drops.select("path", "line_no", "line").join(cands.select("path", "original_path"), "path")
    # Only the originals' lines take part, so files with unique content are never shuffled here.
    originals = cands.select(F.col("original_path").alias("path")).distinct()
    b = drops.join(originals, "path", "left_semi").select(
        F.col("path").alias("original_path"), "line_no", "line")
    matched = a.join(b, ["original_path", "line_no", "line"]).groupBy("path").agg(F.count(F.lit(1)).alias("_m"))
    confirmed = cands.join(matched, "path").where(F.col("_m") == F.col("lines"))
    return confirmed.select("path", "original_path", "delivered_at", "original_delivered_at")
