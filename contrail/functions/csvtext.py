"""Splitting delivered CSV lines into fields with built-in string functions.

Fields are separated by commas outside double quotes; a field wrapped in quotes
loses them and a doubled quote inside becomes one quote. Everything runs as
JVM expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: quoted segments (a doubled quote stays inside; an unclosed
# quote runs to the end of the line) and unquoted text without commas. The line is
# scanned with a comma put in front, so every match starts by consuming a comma and
# no match is empty. Possessive quantifiers keep the scan linear in the line length.
_FIELD = r',((?:"(?:[^"]|"")*+"?|[^,"]++)*+)'

BOM = "\ufeff"


def split_fields(line: Column) -> Column:
    """Array of raw (still quoted) fields of a CSV line, scanning it once from the left."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field text with surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Array of field values: unquoted, with empty fields as NULL."""
    return F.transform(split_fields(line), lambda f: F.nullif(unquote(f), F.lit("")))


def parse_fields_keep_empty(line: Column) -> Column:
    """Array of unquoted field values, empty fields kept as empty text."""
    return F.transform(split_fields(line), unquote)


def strip_bom(text: Column) -> Column:
    """Text without one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
