"""Word counts over text files (``text_lines``) and over the document collection (``documents``).

Tokenizing, lower-casing and counting are all Spark built-ins: lines are split into arrays, exploded, and counted
with a hash aggregation that combines counts inside each task before the shuffle, so a very frequent word costs
one partial row per task. Two word definitions exist (see ``functions.text``) and are never mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.text import (DOCUMENT_SPACE_SPLIT, SPACE_SPLIT, tokenize_whitespace, tokenize_spaces,
                                        is_blank_text, lowercase)
from procurelens.operators import reports as R
from procurelens.operators.sketches import heavy_hitters
from procurelens.session import new_run_dir
from procurelens.sources.tables import documents, text_lines
from procurelens.sources.text import read_key_values, read_lines, write_key_values

# Words of the frequency definition (space-split, kept when visible, lower-cased), for SQL engines with RE2.
FREQUENCY_WORDS_SQL = """
SELECT lower(w) AS word FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
WHERE regexp_matches(w, '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]')
"""
# Words of the count definition (split at runs of space, tab, LF, CR, FF; case kept).
COUNT_WORDS_SQL = """
SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS w FROM text_lines)
WHERE w <> ''
"""


def frequency_words(lines: DataFrame, col: str = "value", split_pattern: str = SPACE_SPLIT) -> DataFrame:
    """One row per kept word occurrence, lower-cased, with the other columns of its line."""
    others = [c for c in lines.columns if c != col]
    return lines.select(*others, F.explode(tokenize_spaces(col, split_pattern)).alias("word")) \
        .withColumn("word", lowercase("word"))


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per whitespace-separated word occurrence, case kept."""
    others = [c for c in lines.columns if c != col]
    return lines.select(*others, F.explode(tokenize_whitespace(col)).alias("word"))


def word_totals(words: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts over all text lines, most frequent first."""
    counts = word_totals(frequency_words(text_lines(spark, folder).select("value")))
    return counts.orderBy(F.col("n").desc())


WORD_FREQUENCIES_SQL = f"SELECT word, count(*) AS n FROM ({FREQUENCY_WORDS_SQL}) GROUP BY word ORDER BY n DESC"


def case_sensitive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive whitespace-separated word counts over all text lines, not yet ordered."""
    return word_totals(count_words(text_lines(spark, folder).select("value")))


def word_counts_to(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write ``word<TAB>n`` lines in byte order of word to the new folder ``output``, and return them."""
    write_key_values(case_sensitive_counts(spark, folder), "word", "n", output)
    return read_key_values(spark, output, "word", "n").orderBy("word")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive word counts in word order, written as a tab-separated text folder under the work folder."""
    return word_counts_to(spark, folder, f"{new_run_dir(spark, 'word_counts')}/output")


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({COUNT_WORDS_SQL}) GROUP BY word ORDER BY word"


def last_20_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 greatest words of the case-sensitive count, in ascending byte order (the tail of its file)."""
    return R.last_by_key(case_sensitive_counts(spark, folder), "word", 20)


LAST_20_WORDS_SQL = f"""
SELECT * FROM (SELECT word, count(*) AS n FROM ({COUNT_WORDS_SQL}) GROUP BY word ORDER BY word DESC LIMIT 20)
ORDER BY word
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent lower-cased words, ranked, ties by word."""
    counts = word_totals(frequency_words(text_lines(spark, folder).select("value")))
    return R.ranked_top(counts, [F.col("n").desc(), F.col("word").asc()], 20).select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({FREQUENCY_WORDS_SQL}) GROUP BY word) ORDER BY rank LIMIT 20
"""


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """All kept words and the distinct lower-cased words over the text lines."""
    counts = word_totals(frequency_words(text_lines(spark, folder).select("value")))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
                      F.count(F.lit(1)).alias("distinct_words"))


VOCABULARY_SIZE_SQL = f"SELECT count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM ({FREQUENCY_WORDS_SQL})"


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words, and distinct lower-cased words estimated with HyperLogLog++ (no exact distinct count)."""
    words = frequency_words(text_lines(spark, folder).select("value"))
    return words.agg(F.count(F.lit(1)).alias("tokens"),
                     F.approx_count_distinct("word", 0.01).alias("distinct_words_estimate"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent lower-cased words, estimated with a frequent-items sketch."""
    words = frequency_words(text_lines(spark, folder).select("value"))
    estimates = heavy_hitters(words, "word", 20)
    return (estimates.orderBy(F.col("n").desc(), F.col("word").asc()).limit(20)
            .select("word", F.col("n").alias("n_estimate")))


def word_frequencies_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts per text file."""
    words = frequency_words(text_lines(spark, folder).select("file_name", "value"))
    return word_totals(words, ("file_name",))


WORD_FREQUENCIES_BY_FILE_SQL = """
SELECT file_name, lower(w) AS word, count(*) AS n
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS w FROM text_lines)
WHERE regexp_matches(w, '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]') GROUP BY 1, 2
"""


def line_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per text file: lines, blank lines, whitespace-separated words and the longest line in characters."""
    lines = text_lines(spark, folder)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank_text("value")).alias("blank_lines"),
        F.sum(F.size(tokenize_whitespace("value"))).cast("bigint").alias("tokens"),
        F.max(F.length("value")).cast("int").alias("max_line_chars"))


LINE_STATS_BY_FILE_SQL = """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE NOT regexp_matches(value, '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]')) AS blank_lines,
       sum(len(list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> ''))) AS tokens,
       CAST(max(length(value)) AS INTEGER) AS max_line_chars
FROM text_lines GROUP BY file_name
"""


def document_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts over the document collection (cut at spaces and line breaks), most frequent first."""
    docs = documents(spark, folder).select(F.col("text").alias("value"))
    counts = word_totals(frequency_words(docs, "value", DOCUMENT_SPACE_SPLIT))
    return counts.orderBy(F.col("n").desc())


DOCUMENT_WORD_FREQUENCIES_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\r\\n]')) AS w FROM documents)
WHERE regexp_matches(w, '[^\\s\\pZ\\x0b\\x1c-\\x1f\\x85]') GROUP BY 1 ORDER BY n DESC
"""


def document_word_counts_to(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write case-sensitive document word counts as ``word<TAB>n`` lines in word order to ``output``."""
    docs = documents(spark, folder).select(F.col("text").alias("value"))
    write_key_values(word_totals(count_words(docs)), "word", "n", output)
    return read_key_values(spark, output, "word", "n").orderBy("word")


def document_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive document word counts in word order, written under the work folder."""
    return document_word_counts_to(spark, folder, f"{new_run_dir(spark, 'document_word_counts')}/output")


DOCUMENT_WORD_COUNTS_SQL = """
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS w FROM documents)
WHERE w <> '' GROUP BY 1 ORDER BY word
"""


def count_words_under(spark: SparkSession, path: str) -> DataFrame:
    """Words of the text files under ``path`` with their counts, by both definitions: ``counting`` is ``lower`` for the
    lower-cased words of the frequency count and ``exact`` for the case-sensitive ones."""
    lines = read_lines(spark, path)
    lower, exact = word_totals(frequency_words(lines)), word_totals(count_words(lines))
    return lower.select(F.lit("lower").alias("counting"), "word", "n").unionByName(exact.select(F.lit("exact").alias("counting"), "word", "n"))
