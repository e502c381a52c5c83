"""Keeping the reporting table (``report_lines``) in step with the load target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.session import new_run_dir
from procurelens.sources.tables import loaded_lines, read_table
from procurelens.sources.versions import has_version, next_version, read_latest


def day_of(number: str) -> Column:
    """Midnight of the day that a yyyyMMdd number names; null when it names none."""
    digits = F.when(F.col(number).between(10_000_000, 99_999_999), F.col(number).cast("string"))
    return F.regexp_replace(digits, "^(....)(..)(..)$", "$1-$2-$3").try_cast("timestamp_ntz")


def as_report_lines(loaded: DataFrame) -> DataFrame:
    """Rows of the load target in the columns and types of the reporting table; empty text becomes null."""
    columns = []
    for field in S.PURCHASE_LINES_SCHEMA.fields:
        if field.name in ("cutoff_date", "order_date"):
            value = day_of(field.name)
        elif field.name in S.TEXT_COLUMNS:
            value = F.nullif(F.col(field.name), F.lit(""))
        else:
            value = F.col(field.name).cast(field.dataType)
        columns.append(value.alias(field.name))
    return loaded.select(F.col("id").alias("line_id"), *columns)


def refreshed(reported: DataFrame, loaded: DataFrame) -> DataFrame:
    """The reporting table with the rows of the load target in place of all rows that have their ids.

    Other rows, made by hand or left from lines no longer loaded, stay as they are.
    """
    others = reported.join(loaded.select(F.col("id").alias("line_id")), "line_id", "left_anti")
    return others.select("line_id", *S.LINE_COLUMNS).unionByName(as_report_lines(loaded))


def refresh_table(spark: SparkSession, table: str, loaded: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Bring the stored reporting table at ``table`` up to date with the load target ``loaded``, and return it.

    The refresh starts from the table's newest version, or from ``initial`` where it has none yet, and is stored as the next one.
    Reports that read ``versions.read_latest(spark, table)`` see it from then on.
    """
    reported = read_latest(spark, table) if initial is None or has_version(spark, table) else initial
    refreshed(reported, loaded).write.parquet(next_version(spark, table))
    return read_latest(spark, table)


def refresh_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting table of ``folder``, brought up to date with the load target there and stored as a table of this run."""
    table = new_run_dir(spark, "report_lines")
    return refresh_table(spark, table, loaded_lines(spark, folder), read_table(spark, folder, "report_lines"))


REFRESH_REPORT_LINES_SQL = """
SELECT line_id, cutoff_date, supplier_id, order_date, order_no, category_code, category_desc, amount, file_no, funding_source,
       expense_code, expense_desc, quantity, item_type, resource_type, function_name, goal_code, program_code, subprogram_code
FROM report_lines r WHERE NOT EXISTS (SELECT 1 FROM loaded_lines l WHERE l.id = r.line_id)
UNION ALL
SELECT id, CASE WHEN cutoff_date BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(cutoff_date AS VARCHAR), '%Y%m%d') END,
       supplier_id, CASE WHEN order_date BETWEEN 10000000 AND 99999999 THEN try_strptime(CAST(order_date AS VARCHAR), '%Y%m%d') END,
       order_no, nullif(category_code, ''), nullif(category_desc, ''), CAST(amount AS DOUBLE), file_no, nullif(funding_source, ''),
       expense_code, nullif(expense_desc, ''), CAST(quantity AS DOUBLE), nullif(item_type, ''), nullif(resource_type, ''),
       nullif(function_name, ''), goal_code, program_code, subprogram_code
FROM loaded_lines
"""
