"""Jobs over raw extract files (``csv_lines``): parse, clean, check, summarise, rewrite and compare them.

Files are quarterly cumulative extracts of one buying unit per folder, named ``UNIT/compras_YYYYMMDD.csv``.
All work is keyed by (file_name, line_no); nothing assumes that a file is small, so per-file results come from
aggregations (combined map-side) rather than from collecting a file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.functions import cells as C
from procurelens.operators.prefix import group_prefix_sums, positional_ids
from procurelens.session import checkpointed, new_run_dir
from procurelens.sources import extract as X
from procurelens.sources.tables import csv_lines, loaded_lines

EXTRACT_NAME_PATTERN = r"^(.*)/compras_([0-9]{8})\.csv$"


def read_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every extract file as 18 text cells, with file name, line number and field count."""
    return X.records(csv_lines(spark, folder))


def clean_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and quantity cells of every record, as text and as two-place decimals (NULL when unreadable)."""
    recs = X.records(csv_lines(spark, folder))
    return recs.select("file_name", "line_no", F.col("amount").alias("amount_text"),
                       C.clean_numeric("amount").alias("amount"), F.col("quantity").alias("quantity_text"),
                       C.clean_numeric("quantity").alias("quantity"))


def checked_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Records with ``reasons``, the load rules each one breaks."""
    return X.with_reasons(X.records(lines, keep_line=keep_line))


def violations_by_file(lines: DataFrame) -> DataFrame:
    """Per file and rule, the records that break it."""
    recs = checked_records(lines)
    return (recs.select("file_name", F.explode("reasons").alias("rule"))
            .groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("records")))


def validate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Records breaking each load rule, per extract file and rule."""
    return violations_by_file(csv_lines(spark, folder))


def split_bad_records(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the records breaking a rule (with their raw line and reasons) to the new folder ``quarantine_path``;
    return the records that break none, ready for the load."""
    recs = checked_records(lines, keep_line=True)
    bad = recs.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")
    bad.write.parquet(quarantine_path)
    return recs.where(F.size("reasons") == 0).drop("line", "reasons")


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records that break a load rule, as written to a quarantine table; the others are written beside it, for the load."""
    run = new_run_dir(spark, "quarantine")
    split_bad_records(csv_lines(spark, folder), f"{run}/bad_records").write.parquet(f"{run}/good_records")
    return spark.read.parquet(f"{run}/bad_records")


def extract_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: header check, records, blank lines, records breaking a rule, and the cutoff dates found.

    One pass parses and checks the records and aggregates them per file (the cutoff set is collected as a set, so
    it is combined map-side and holds only distinct values); a second, light pass over the raw lines finds the
    header and the blank lines.
    """
    lines = csv_lines(spark, folder)
    expected = F.array(*[F.lit(n) for n in S.EXTRACT_HEADER_NAMES])
    header_ok = C.csv_fields(C.strip_bom("line")) == expected
    per_line = lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, header_ok)), F.lit(False)).alias("header_ok"),
        F.count_if((F.col("line_no") > 1) & C.is_blank_line("line")).alias("blank_lines"))
    cutoff = F.when(~C.is_missing("cutoff_date"), F.trim("cutoff_date"))
    per_record = checked_records(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.size("reasons") > 0).alias("bad_records"),
        F.array_sort(F.collect_set(cutoff)).alias("cutoffs"))
    return (per_line.join(per_record, "file_name", "left")
            .select("file_name", "header_ok", F.coalesce("records", F.lit(0)).alias("records"), "blank_lines",
                    F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
                    F.coalesce("cutoffs", F.array().cast("array<string>")).alias("cutoffs")))


def _csv_cell(x: Column) -> Column:
    return F.when(x.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(x)


def _new_name(header: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in S.EXTRACT_HEADER.items() for x in pair])
    return F.coalesce(mapping[header], header)


def header_mapping(lines: DataFrame) -> DataFrame:
    """Per file and header position: the name read and its snake_case name (unknown names kept)."""
    headers = X.header_fields(lines).select("file_name", F.posexplode("header").alias("pos", "header"))
    return headers.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "header",
                          _new_name(F.col("header")).alias("new_header"))


def write_normalized_files(lines: DataFrame, output: str) -> DataFrame:
    """Write every file back as CSV with a snake_case header line and its other lines unchanged.

    Output is a new folder with one subfolder per file (``file_name=...``); within a subfolder the part files come
    in line order, so a large file is written by many tasks.
    """
    names = F.transform(C.csv_fields(C.strip_bom("line")), lambda header: _csv_cell(_new_name(header)))
    body = lines.select("file_name", "line_no", F.when(F.col("line_no") == 1, F.array_join(names, ",")).otherwise(F.col("line")).alias("value"))
    (body.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value")
     .write.partitionBy("file_name").text(output))
    return header_mapping(lines)


def normalize_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite every extract file with snake_case headers under the work folder; return the header mapping."""
    output = f"{new_run_dir(spark, 'normalized_extracts')}/files"
    write_normalized_files(csv_lines(spark, folder), output)
    return header_mapping(csv_lines(spark, folder))


def identical_files(lines: DataFrame) -> DataFrame:
    """Files with the same line count and the same text at every line number as at least one other file.

    Files are grouped by line count and two 64-bit fingerprints of their (line_no, line) pairs; each member of a
    group is then compared line by line with the group's smallest file name, so the answer is exact.
    """
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "line_no", "line")).alias("_h2"))
    groups = prints.groupBy("lines", "_h1", "_h2").agg(F.min("file_name").alias("same_as"),
                                                       F.count(F.lit(1)).alias("_files"))
    members = prints.join(groups.where(F.col("_files") >= 2), ["lines", "_h1", "_h2"]) \
        .select("file_name", "same_as", "lines")
    mine = lines.join(members.select("file_name", "same_as"), "file_name")
    representatives = members.select(F.col("same_as").alias("file_name")).distinct()
    theirs = (lines.join(representatives, "file_name", "left_semi")
              .select(F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("_rep_line")))
    matched = (mine.join(theirs, ["same_as", "line_no"], "left")
               .groupBy("file_name").agg(F.count_if(F.col("line") == F.col("_rep_line")).alias("_same")))
    return members.join(matched, "file_name").where(F.col("_same") == F.col("lines")).select(
        "file_name", "same_as", "lines")


def duplicate_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files delivered more than once under different names with identical content."""
    return identical_files(csv_lines(spark, folder))


def extract_chain(lines: DataFrame) -> DataFrame:
    """The quarterly extracts of each folder by the date in their names: file_name, previous and next (null at the ends)."""
    files = (lines.select("file_name").distinct().where(F.col("file_name").rlike(EXTRACT_NAME_PATTERN))
             .select("file_name", F.regexp_extract("file_name", EXTRACT_NAME_PATTERN, 1).alias("unit"),
                     F.regexp_extract("file_name", EXTRACT_NAME_PATTERN, 2).alias("stamp")))
    by_unit = Window.partitionBy("unit").orderBy("stamp", "file_name")
    return files.select("file_name", F.lag("file_name").over(by_unit).alias("previous"), F.lead("file_name").over(by_unit).alias("next"))


def beside_previous(per_file: DataFrame, chain: DataFrame, keys: list[str], figures: list[str]) -> DataFrame:
    """Per compared file and key, each figure in the file (``<figure>_after``) and in the previous one (``<figure>_before``).

    ``per_file`` has one row per file_name and key. Each row counts for its own file and for the next one, so both sides
    meet in one aggregation, without a join of the files; a figure is null where a side lacks the key.
    """
    def role(file: Column, side: str) -> Column:
        return F.struct(file.alias("_file"), *[
            (F.col(f) if side == at else F.lit(None).cast(per_file.schema[f].dataType)).alias(f"{f}_{at}")
            for f in figures for at in ("before", "after")])

    own = F.when(F.col("previous").isNotNull(), F.col("file_name"))
    rows = per_file.join(chain, "file_name").select(*keys, F.inline(F.array(role(own, "after"), role(F.col("next"), "before"))))
    sides = [f"{f}_{at}" for f in figures for at in ("before", "after")]
    return (rows.where(F.col("_file").isNotNull()).groupBy(F.col("_file").alias("file_name"), *keys)
            .agg(*[F.max(c).alias(c) for c in sides]))


def new_records(lines: DataFrame) -> DataFrame:
    """Records of each quarterly extract that were not in the previous extract of the same folder.

    Two records are the same when all fields but the cutoff are equal as text. A record occurring k times in a
    file and j times in the previous one contributes its last k - j occurrences. Counts are compared first, so only
    records that occur more often than before are put in order. Occurrence numbers come from prefix sums, so one
    record repeated very often does not land in one task.
    """
    named = lines.where(F.col("file_name").rlike(EXTRACT_NAME_PATTERN))
    recs = X.records(named).select("file_name", "line_no", "order_date", "order_no",
                                   F.array(*[F.col(c) for c in S.LINE_COLUMNS[1:]]).alias("_key"), F.lit(1).alias("_one"))
    counts = recs.groupBy("file_name", "_key").agg(F.count(F.lit(1)).alias("n"))
    compared = beside_previous(counts, extract_chain(lines), ["_key"], ["n"])
    known = F.coalesce("n_before", F.lit(0))
    surplus = compared.where(F.col("n_after") > known).select("file_name", "_key", known.alias("_known"))
    placed = group_prefix_sums(recs.join(surplus, ["file_name", "_key"]), ["file_name", "_key"], ["line_no"], ["_one"])
    return placed.where(F.col("_one_before") >= F.col("_known")).select("file_name", "line_no", "order_date", "order_no")


def extract_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarterly extract, the records not present in the previous extract of its folder."""
    return new_records(csv_lines(spark, folder))


def revised_orders(lines: DataFrame) -> DataFrame:
    """Orders that an extract added, revised or withdrew against the previous extract of the same folder.

    An order is a pair of order number and item type; it is revised when its number of lines or its amount differs.
    """
    named = lines.where(F.col("file_name").rlike(EXTRACT_NAME_PATTERN))
    order = ["order_no", "item_type"]
    orders = (X.records(named).dropna(subset=order).groupBy("file_name", *order)
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(C.clean_numeric("amount")).alias("amount")))
    both = beside_previous(orders, extract_chain(lines), order, ["lines", "amount"])
    same = (F.col("lines_before") == F.col("lines_after")) & F.col("amount_before").eqNullSafe(F.col("amount_after"))
    change = (F.when(F.col("lines_before").isNull(), "new").when(F.col("lines_after").isNull(), "withdrawn")
              .when(~same, "revised"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "file_name", *order, "change", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_before", "lines_after")],
        "amount_before", "amount_after")


def order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders added, revised or withdrawn by each quarterly extract."""
    return revised_orders(csv_lines(spark, folder))


def spend_statistics(lines: DataFrame, groupings: list[str], within: list[str] | None = None, **more: Column) -> DataFrame:
    """Spend statistics of lines from any source (extract files, a Parquet or a database table) by each of ``groupings``.

    One row per grouping (``grouped_by``) and value (``group_value``, null being a group of its own), separately for
    each value of the ``within`` columns: largest, smallest, mean and total amount over the amounts present, and all
    lines. ``more`` adds aggregates. All groupings come from one pass over the lines.
    """
    within = within or []
    amount = F.col("amount").try_cast(S.MONEY)
    values = F.array(*[F.struct(F.lit(g).alias("grouped_by"), F.col(g).cast("string").alias("group_value")) for g in groupings])
    kept = [c for c in lines.columns if c not in ("amount", "grouped_by", "group_value")]
    return (lines.select(*kept, amount.alias("amount"), F.inline(values)).groupBy(*within, "grouped_by", "group_value")
            .agg(F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"),
                 (F.sum("amount").cast("double") / F.nullif(F.count("amount"), F.lit(0))).alias("mean_amount"),
                 F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("lines"),
                 *[value.alias(name) for name, value in more.items()]))


def latest_extract_spending(lines: DataFrame) -> DataFrame:
    """Spend statistics of each buying unit's latest extract that the load would accept, by funding source and item type.

    Extracts are cumulative, so the latest one holds a unit's whole spend. Every file is summed up in the pass that
    checks its records; the choice of files then works on those small sums.
    """
    recs = checked_records(lines.where(F.col("file_name").rlike(EXTRACT_NAME_PATTERN)))
    cleaned = recs.select("file_name", "reasons", C.clean_numeric("amount").alias("amount"),
                          *[F.when(~C.is_missing(c), F.col(c)).alias(c) for c in ("funding_source", "item_type")])
    sums = checkpointed(spend_statistics(cleaned, ["funding_source", "item_type"], ["file_name"],
                                         bad_records=F.count_if(F.size("reasons") > 0)))
    unit, stamp = (F.regexp_extract("file_name", EXTRACT_NAME_PATTERN, i) for i in (1, 2))
    valid = sums.groupBy("file_name").agg(F.sum("bad_records").alias("bad")).where("bad = 0")
    latest = valid.groupBy(unit.alias("unit")).agg(F.max_by("file_name", stamp).alias("file_name")).select("file_name")
    return sums.join(latest, "file_name").drop("bad_records")


def extract_spending_report(spark: SparkSession, folder: str) -> DataFrame:
    """From raw extract files to the spending report of each buying unit."""
    return latest_extract_spending(csv_lines(spark, folder))


def max_id(target: DataFrame) -> int:
    """The largest id of a load target, 0 when it is empty."""
    return int(target.agg(F.max("id")).first()[0] or 0)


def record_ids(lines: DataFrame, first_id: int) -> DataFrame:
    """file_name, line_no and a new dense id from ``first_id`` in (file_name, line_no) order."""
    recs = lines.where(X.is_record_line()).select("file_name", "line_no")
    return positional_ids(recs, "file_name", "line_no", first_id)


def assign_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A new row id for every extract record, continuing after the highest id already loaded."""
    return record_ids(csv_lines(spark, folder), max_id(loaded_lines(spark, folder)) + 1)
