"""Expressions over the text cells of an extract record: CSV splitting, missing markers and number parsing.

Everything here is a Spark built-in expression, so it runs inside whole-stage code generation with no Python
worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

# One CSV field preceded by its comma: a double-quoted field (quotes inside doubled), which may go on after its closing
# quote, or a run of non-commas.
# The quantifiers are possessive so that a cell of many thousand characters does not recurse in the regex engine.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'

# Cell texts that mean "no value" in an extract, as the loader reads them.
MISSING_MARKERS = ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None"]

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BYTE_ORDER_MARK = "\ufeff"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
MONEY_LIMIT = 10 ** 13


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: str | Column) -> Column:
    """array<string>: the fields of one CSV record, unquoted (a doubled quote becomes one quote), not trimmed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        inner = F.replace(F.regexp_extract(x, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        quoted = x.startswith('"') & x.rlike(QUOTED_PATTERN)
        return F.when(quoted, F.concat(inner, F.regexp_extract(x, QUOTED_PATTERN, 2))).otherwise(x)

    return F.transform(raw, unquote)


def field(fields: Column, position: int) -> Column:
    """The field at 1-based ``position``, null when the record is shorter or the field is empty."""
    value = F.get(fields, position - 1)
    return F.when(value != "", value)


def strip_bom(line: str | Column) -> Column:
    return F.regexp_replace(_col(line), "^" + BYTE_ORDER_MARK, "")


def is_blank_line(line: str | Column) -> Column:
    """An empty line or one of spaces only."""
    return _col(line).rlike("^ *$")


def is_missing(cell: str | Column) -> Column:
    cell = _col(cell)
    return cell.isNull() | cell.isin(MISSING_MARKERS)


def is_bad_integer(cell: str | Column) -> Column:
    """A present cell that is not an optional sign and digits (spaces around allowed)."""
    cell = _col(cell)
    return ~is_missing(cell) & ~cell.rlike(INTEGER_PATTERN)


def integer_value(cell: str | Column) -> Column:
    """decimal(38,0) of a well-formed integer cell; null when missing or malformed."""
    cell = _col(cell)
    ok = ~is_missing(cell) & cell.rlike(INTEGER_PATTERN)
    return F.when(ok, F.trim(cell).try_cast("decimal(38,0)"))


def integer_cast(cell: str | Column, type_name: str) -> Column:
    """A well-formed integer cell as ``type_name`` (int or bigint); null when missing, malformed or too large."""
    cell = _col(cell)
    ok = ~is_missing(cell) & cell.rlike(INTEGER_PATTERN)
    return F.when(ok, F.trim(cell).try_cast(type_name))


def is_int_out_of_range(cell: str | Column) -> Column:
    """A well-formed integer cell outside the 32-bit range (or too long to read at all)."""
    cell = _col(cell)
    ok = ~is_missing(cell) & cell.rlike(INTEGER_PATTERN)
    value = integer_value(cell)
    return ok & (value.isNull() | (value < F.lit(INT_MIN)) | (value > F.lit(INT_MAX)))


def _decimal_text(cell: Column) -> Column:
    return F.regexp_replace(cell, "[, ]", "")


def parsed_money(cell: str | Column) -> Column:
    """decimal(38,2): commas and spaces dropped, read as a decimal number, rounded half away from zero."""
    text = _decimal_text(_col(cell))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,2)"))


def is_money_too_large(cell: str | Column) -> Column:
    """A cell that reads as a finite number whose rounded magnitude is 10^13 or more."""
    text = _decimal_text(_col(cell))
    value = text.try_cast("decimal(38,2)")
    return F.coalesce(text.rlike(DECIMAL_PATTERN) & (value.isNull() | (F.abs(value) >= F.lit(MONEY_LIMIT))),
                      F.lit(False))


def clean_numeric(cell: str | Column) -> Column:
    """decimal(15,2) of a money cell; null for missing text, other text, NaN, infinity or 10^13 and more."""
    value = parsed_money(cell)
    return F.when(F.abs(value) < F.lit(MONEY_LIMIT), value.cast("decimal(15,2)"))


def fill_text(cell: str | Column) -> Column:
    """A text cell for the load target: missing becomes the empty string, anything else is kept as it is."""
    cell = _col(cell)
    return F.when(is_missing(cell), F.lit("")).otherwise(cell)


def clean_numeric_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clean the named money columns of a table: text cells as ``clean_numeric``; numeric columns pass through,
    rounded half away from zero to two places (NULL when out of range)."""
    out = []
    for f in df.schema.fields:
        if f.name not in cols:
            out.append(F.col(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(clean_numeric(f.name).alias(f.name))
        else:
            value = F.col(f.name).try_cast("decimal(38,2)")
            out.append(F.when(F.abs(value) < F.lit(MONEY_LIMIT), value.cast("decimal(15,2)")).alias(f.name))
    return df.select(*out)
