"""License notices in texts, by an exact set-similarity join of text blocks with templates; built-in functions only.

A text is cut into blocks of ``2 * BLOCK_WORDS`` words that begin every ``BLOCK_WORDS`` words, so any run of up to ``BLOCK_WORDS``
words lies whole in one of them. A template is the set of words of a notice, and a block meets it when it holds at least a
given share of them. All sets are ordered by how many documents hold a word, rarest first. A block that meets a template then
has one of the template's first words (prefix filter), enough template words in all (length filter), and enough of them from
the first common word on (positional filter). Only pairs that pass are compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import id_and_text
from procurelens.sources.tables import read_table

BLOCK_WORDS = 256
#: Phrases that name a license; each word must follow the one before it.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that license texts ask to be put on a work. Variants of a license share the label of its family.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: What stands between words: all ASCII characters but digits and letters.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lowered: runs of digits, letters and all characters beyond ASCII."""
    plain = F.translate(text, BETWEEN + CAPITALS, " " * len(BETWEEN) + CAPITALS.lower())
    return F.array_remove(F.split(plain, " "), "")


def _distinct_words(text: str) -> list[str]:
    return list(dict.fromkeys(re.findall("[a-z0-9]+", text.lower())))


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def rarest_first(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that hold them, then by themselves; one row per word reaches the driver."""
    met = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), _array(words))).alias("word"))
    counts = {r["word"]: r["count"] for r in met.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def prefixes(templates: list[tuple[str, list[str], float, bool]], order: list[str]) -> list[tuple]:
    """Rows ``(token, place, template, label, words, least, phrase)`` of the words by which blocks can meet a template.

    ``templates`` are ``(label, words, share, whether the words must follow each other)``. A block with ``least`` of a
    template's words has at least one of its ``len(words) - least + 1`` rarest.
    """
    rank, rows = {w: i for i, w in enumerate(order)}, []
    for number, (label, words, share, is_phrase) in enumerate(templates):
        ordered = sorted(set(words), key=rank.__getitem__)
        least = max(1, math.ceil(share * len(ordered) - 1e-9))
        rows += [(w, i, number, label, ordered, least, words if is_phrase else None) for i, w in enumerate(ordered[: len(ordered) - least + 1])]
    return rows


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, phrases: dict[str, str] | None = None, share: float = 0.8) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` per row of ``docs``.

    ``phrases``: ``(word, label)`` for each place where a phrase stands, words counted from 0. ``notices``: ``(word, label,
    contained)`` for each block with at least ``share`` of a notice's distinct words, and the word at which the block begins.
    Null and empty texts have no words and two empty arrays. Repeated rows and null ids keep rows of their own; other columns
    are not read. Templates are parameters, in ASCII letters and digits, of ``BLOCK_WORDS`` words at most.
    """
    templates = [(label, _distinct_words(text), share, False) for label, text in (NOTICES if notices is None else notices).items()]
    templates += [(label, phrase.split(" "), 1.0, True) for phrase, label in (PHRASES if phrases is None else phrases).items()]
    docs, spark = id_and_text(docs), docs.sparkSession
    order = rarest_first(docs, sorted({w for _, words, _, _ in templates for w in words}))
    rows = prefixes(templates, order)
    table = spark.createDataFrame(rows, "token string, place int, template int, label string, template_words array<string>, least int, phrase array<string>")
    first_words = _array(sorted({r[0] for r in rows}))

    def has_any(words: str | Column) -> Column:
        return F.size(F.array_intersect(words, first_words)) > 0

    def block(start: Column) -> Column:
        return F.struct(start.alias("start"), F.slice("words", start + 1, 2 * BLOCK_WORDS).alias("words"))

    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    starts = F.when(has_any("words"), F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_WORDS)))
    blocks = F.filter(F.transform(starts, block), lambda b: has_any(b["words"]))
    blocks = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.explode_outer(blocks).alias("block"))
    blocks = blocks.withColumn("present", F.array_intersect(_array(order), "block.words"))
    met = blocks.select("*", F.explode_outer(F.array_intersect("present", first_words)).alias("token"))
    most = 1 + F.least(F.size("template_words") - F.col("place") - 1, F.size("present") - F.array_position("present", F.col("token")))
    can_meet = (F.size("present") >= F.col("least")) & (most >= F.col("least"))
    pairs = met.join(F.broadcast(table), "token", "left").withColumn("common", F.when(can_meet, F.array_intersect("template_words", "present")))
    # a pair met by several words counts at the first of them
    meets = (F.size("common") >= F.col("least")) & (F.element_at("common", 1) == F.col("token"))
    places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1)), lambda i: F.slice("block.words", i + 1, F.size("phrase")) == F.col("phrase"))
    found = pairs.select(
        "doc_id", "row", "n_words",
        F.when(meets & F.col("phrase").isNotNull(), F.transform(places, lambda i: F.struct(
            (F.col("block.start") + i).cast("long").alias("word"), F.col("label").alias("label")))).alias("phrases"),
        F.when(meets & F.col("phrase").isNull(), F.struct(
            F.col("block.start").cast("long").alias("word"), "label", (F.size("common") / F.size("template_words")).alias("contained"))).alias("notice"))
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("phrases"))).alias("phrases"), F.array_sort(F.collect_list("notice")).alias("notices")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes: places of their names, all labels, and the largest share of a template found."""
    found = find_licenses(read_table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.contained"), F.lit(0.0))).alias("score"))
