"""Lower-cased word counts kept up to date while text lines arrive as Parquet files.

Words are those of the frequency count (``functions.text``). Counts live in the state store; each batch appends the
counts it changed to the results folder (see ``streaming.batches``), so the output grows with the changes, not
with the vocabulary times the batches. The checkpoint folder keeps the files already read, the counts and the
committed batches, so a restart neither loses nor double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelens import schema as S
from procurelens.plans.words import FREQUENCY_WORDS_SQL, frequency_words
from procurelens.session import new_run_dir
from procurelens.sources.tables import arriving
from procurelens.streaming.batches import append_batch, latest_per_key, read_batches


def start_word_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, results_path: str,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files under ``source_dir`` (subfolders included) matching ``file_glob``."""
    reader = spark.readStream.schema(S.TEXT_LINES_SCHEMA).option("pathGlobFilter", file_glob) \
        .option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = frequency_words(reader.parquet(source_dir).select("value")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, results_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the text lines of ``folder`` until it has caught up; return the current counts."""
    run = new_run_dir(spark, "stream_word_counts")
    query = start_word_counts(spark, arriving(folder, "text_lines"), f"{run}/checkpoint", f"{run}/results")
    query.awaitTermination()
    return read_word_counts(spark, f"{run}/results")


RESULT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def read_word_counts(spark: SparkSession, results_path: str) -> DataFrame:
    """The current counts of a word-count stream."""
    return latest_per_key(read_batches(spark, results_path, RESULT_SCHEMA), ["word"])


STREAM_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({FREQUENCY_WORDS_SQL}) GROUP BY word"
