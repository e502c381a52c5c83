"""Extract files held as lines (``csv_lines``): records, load-rule checks and typed rows.

An extract file is a CSV file with a header line; each later non-blank line is one record. Files are parsed from
their lines with built-in expressions (see ``functions.cells``), so a file of any size is spread over as many
tasks as its lines, and no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.functions import cells as C

# Load rules in ascending name order, each with a description; a record breaking a rule cannot be loaded.
RULES = {
    "amount_too_large": "amount or quantity of 10^13 or more",
    "bad_integer": "an integer column holds text that is not an optional sign and digits",
    "bigint_out_of_range": "supplier_id or order_no beyond 64 bits",
    "category_code_too_long": "category_code over 50 characters",
    "int_out_of_range": "a 32-bit column outside its range",
    "missing_cutoff_date": "no cutoff_date",
    "missing_order_date": "no order_date",
    "missing_order_no": "no order_no",
    "missing_supplier_id": "no supplier_id",
    "text_too_long": "funding_source, item_type, resource_type or function_name over 100 characters",
    "too_many_fields": "more than 18 fields",
}


def is_record_line(line_no: str | Column = "line_no", line: str | Column = "line") -> Column:
    """Every line but the header (line 1) and blank lines."""
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    return (line_no > 1) & ~C.is_blank_line(line)


def pinned(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` so that each computed column is evaluated once per row.

    A later filter on a plain projected column is pushed below the projection with the column's expression pasted
    in, and an ``explode`` adds such a filter on its own; for the long parse and rule expressions that means
    evaluating them many times per row. Columns produced by a generator (``inline`` of a one-element array) are
    not pushed through, so filters on them stay where they are written.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def records(csv_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per record: file_name, line_no, [line], field_count and the first 18 fields as text.

    Fields are unquoted and not trimmed; an empty or absent field is NULL; fields after the 18th are dropped.
    """
    recs = csv_lines.where(is_record_line())
    with_fields = recs.select("file_name", "line_no", "line", C.csv_fields("line").alias("_fields"))
    keep = ["file_name", "line_no"] + (["line"] if keep_line else [])
    cells = [F.size("_fields").cast("int").alias("field_count")]
    cells += [C.field(F.col("_fields"), i + 1).alias(name) for i, name in enumerate(S.LINE_COLUMNS)]
    return pinned(with_fields, keep, cells)


def _cell_facts(recs: DataFrame) -> DataFrame:
    """Per cell, the facts the rules need, each computed once: missing, integer-shaped, integer value, money."""
    facts = []
    for c in S.INTEGER_COLUMNS:
        facts.append(C.is_missing(c).alias(f"_miss_{c}"))
        facts.append(F.col(c).rlike(C.INTEGER_PATTERN).alias(f"_int_{c}"))
    for c in S.DECIMAL_COLUMNS:
        facts.append(C.is_money_too_large(c).alias(f"_big_{c}"))
    return pinned(recs, recs.columns, facts)


def rule_checks(recs: DataFrame) -> dict[str, Column]:
    """For each rule, the condition under which a record breaks it (over the columns of ``_cell_facts``)."""
    def bad_integer(c: str) -> Column:
        return ~F.col(f"_miss_{c}") & ~F.col(f"_int_{c}")

    def out_of_range(c: str) -> Column:
        # Up to nine digits always fit in 32 bits, so only longer cells are read as numbers.
        text = F.trim(c)
        value = text.try_cast("decimal(38,0)")
        too_long = F.length(F.regexp_replace(text, "^[+-]", "")) > 9
        return F.col(f"_int_{c}") & ~F.col(f"_miss_{c}") & F.when(
            too_long, value.isNull() | (value < F.lit(C.INT_MIN)) | (value > F.lit(C.INT_MAX))).otherwise(False)

    def beyond_64_bits(c: str) -> Column:
        return F.col(f"_int_{c}") & ~F.col(f"_miss_{c}") & F.trim(c).try_cast("bigint").isNull()

    text_limits = [F.coalesce(F.length(c) > limit, F.lit(False))
                   for c, limit in S.SHORT_TEXT_LIMITS.items() if c != "category_code"]
    checks = {
        "amount_too_large": F.col("_big_amount") | F.col("_big_quantity"),
        "bad_integer": _any([bad_integer(c) for c in S.INTEGER_COLUMNS]),
        "bigint_out_of_range": _any([beyond_64_bits(c) for c in S.BIGINT_COLUMNS]),
        "category_code_too_long": F.coalesce(F.length("category_code") > S.SHORT_TEXT_LIMITS["category_code"],
                                             F.lit(False)),
        "int_out_of_range": _any([out_of_range(c) for c in S.INT_COLUMNS]),
        "missing_cutoff_date": F.col("_miss_cutoff_date"),
        "missing_order_date": F.col("_miss_order_date"),
        "missing_order_no": F.col("_miss_order_no"),
        "missing_supplier_id": F.col("_miss_supplier_id"),
        "text_too_long": _any(text_limits),
        "too_many_fields": F.col("field_count") > len(S.LINE_COLUMNS),
    }
    assert list(checks) == list(RULES)
    return checks


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def with_reasons(recs: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the rules the record breaks, each once, in ascending order."""
    facts = _cell_facts(recs)
    checks = rule_checks(facts)
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return pinned(facts, recs.columns, [F.array_compact(flags).alias("reasons")])


def typed(recs: DataFrame) -> DataFrame:
    """The 18 cells typed for the load target: integers read, money cleaned, missing text as ''."""
    out = []
    for name in S.LINE_COLUMNS:
        if name in S.INT_COLUMNS:
            out.append(C.integer_cast(name, "int").alias(name))
        elif name in S.BIGINT_COLUMNS:
            out.append(C.integer_cast(name, "bigint").alias(name))
        elif name in S.DECIMAL_COLUMNS:
            out.append(C.clean_numeric(name).alias(name))
        else:
            out.append(C.fill_text(name).alias(name))
    keep = [c for c in recs.columns if c not in S.LINE_COLUMNS]
    return recs.select(*keep, *out)


def conform_schema(recs: DataFrame) -> DataFrame:
    """Records typed for the load target, each with ``reasons``: the load rules it breaks (empty when none).

    Rows with reasons must not be written; ``plans.loading`` rejects their whole file.
    """
    return typed(with_reasons(recs))


def header_fields(csv_lines: DataFrame) -> DataFrame:
    """file_name and the header names of each file (line 1, byte-order mark dropped)."""
    return csv_lines.where(F.col("line_no") == 1).select(
        "file_name", C.csv_fields(C.strip_bom("line")).alias("header"))
