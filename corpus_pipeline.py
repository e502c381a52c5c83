"""From raw documents to token files for training, in five stages.

Toxic documents go, one document of each group of near copies stays, benchmark passages are cut out, sources are mixed to
their target weights, and the result is written as token ids. Each stage reads the table that the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procurelens.llm import decontaminate, mixing, simhash, token_output, toxicity
from procurelens.llm.storage import saved
from procurelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text stays below the toxicity threshold of its language, learnt from the labels."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are linked by two bits or fewer."""
    return simhash.one_of_each_group(docs, words_per_shingle=3, radius=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of ten words of a benchmark item; documents that are mostly such runs go."""
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix with weights 1, 2, 3 in turn takes them, three times at most."""
    return mixing.mixed(docs, weights=(1, 2, 3), max_repeats=3)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's ids begin in the token files, how many there are, and their checksum."""
    return token_output.token_output(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", cut_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
