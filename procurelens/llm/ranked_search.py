"""Ranked search for many queries at once, over an inverted index whose lists are read in the order of their impact.

Documents are indexed in bundles of bounded size. In each bundle, every query reads the lists of its terms side by side, the
highest impacts first, and keeps two bounds of each document's score: what was read, and that plus the last impact of each list
in which the document was not met yet. It goes on until all documents that can still be among the best have equal bounds, so
that members, ties and scores are exact. The best of all bundles are then ranked together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.decontaminate import words_of
from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

#: After how many words or documents a bundle ends; a longer document is a bundle of its own length.
BUNDLE_WORDS, BUNDLE_DOCS = 2_000_000, 30_000
#: Queries that are searched together, and impacts that a query first reads from each list.
BLOCK_QUERIES, FIRST_READ = 1_000, 512


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends``, each piece as bytes."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def build_index(docs: DataFrame, bundle_words: int = BUNDLE_WORDS) -> DataFrame:
    """``(bundle, term, n_docs, n_words, places, counts, names)``: a row per bundle and term, and one without term per bundle.

    ``places`` are the documents of the bundle that hold the term, ``counts`` how often, both as 32-bit integers. The row
    without a term has all documents: their ids in ``names`` and their lengths in ``counts``.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = TaskContext.get().partitionId() << 33
        numbers, found, lengths, names = defaultdict(count().__next__), [], [], []

        def ended() -> Iterator[pa.RecordBatch]:
            n, terms = np.array(lengths, np.uint32), len(numbers)
            row = [pa.array([bundle]), pa.array([None], pa.binary()), pa.array([int((n > 0).sum())]), pa.array([int(n.sum(dtype=np.int64))]),
                   pa.array([b""]), pa.array([n.tobytes()]), pa.array([names], pa.list_(doc_type))]
            yield pa.RecordBatch.from_arrays(row, columns)
            if not terms:
                return
            keys = np.concatenate(found).astype(np.int64) * len(n) + np.repeat(np.arange(len(n)), n)
            keys, counts = np.unique(keys, return_counts=True)
            term, place = np.divmod(keys, len(n))
            ends = np.flatnonzero(np.diff(term, append=terms)) + 1
            of_term, place, counts = np.diff(ends, prepend=0), place.astype(np.uint32), counts.astype(np.uint32)
            words = [*numbers]
            for at in range(0, terms, 10_000):
                to = min(terms, at + 10_000)
                start = int(ends[at - 1]) if at else 0
                cut = slice(start, int(ends[to - 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle] * (to - at)), pa.array(words[at:to], pa.binary()), pa.array(of_term[at:to]), pa.nulls(to - at, pa.int64()),
                     _binaries(place[cut], ends[at:to] - start), _binaries(counts[cut], ends[at:to] - start),
                     pa.nulls(to - at, pa.list_(doc_type))], columns)

        held = 0
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                words = words_of(text.as_py())
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                names.append(name)
                lengths.append(len(words))
                held += len(words)
                if held >= bundle_words or len(names) >= BUNDLE_DOCS:
                    yield from ended()
                    bundle, held = bundle + 1, 0
                    numbers, found, lengths, names = defaultdict(count().__next__), [], [], []
        if names:
            yield from ended()

    docs = id_and_text(docs)
    name_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["bundle", "term", "n_docs", "n_words", "places", "counts", "names"]
    schema = f"bundle long, term binary, n_docs long, n_words long, places binary, counts binary, names array<{name_type}>"
    return saved(docs.mapInArrow(of, schema), "impact_index")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, k: int, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0 and their sums; ties go to the lower ``order``.

    ``lists`` are ``(documents, impacts)``, each with the highest impacts first and no document twice.
    """
    lower, step = np.zeros(len(order), np.int64), first_read
    lists = [(docs, gains, 0) for docs, gains in lists]
    while True:
        owed, met = 0, np.zeros(len(order), np.int64)
        for at, (docs, gains, read) in enumerate(lists):
            to = min(read + step, len(docs))
            lower[docs[read:to]] += gains[read:to]
            if to < len(docs):
                owed += int(gains[to - 1])
                met[docs[:to]] += gains[to - 1]
            lists[at] = docs, gains, to
        upper = lower + owed - met
        least = max(1, int(np.partition(lower, -k)[-k])) if k < len(lower) else 1
        can_win = upper >= least
        if (upper[can_win] == lower[can_win]).all():
            winners = np.flatnonzero(can_win)
            winners = winners[np.lexsort((order[winners], -lower[winners]))][:k]
            return winners, lower[winners]
        # documents that can't win any more are skipped from here on; lists read to their end owe nothing
        for at, (docs, gains, read) in enumerate(lists):
            wanted = can_win[docs]
            lists[at] = docs[wanted], gains[wanted], int(wanted[:read].sum())
        lists, step = [x for x in lists if x[2] < len(x[0])], 4 * step


def _weights(index: DataFrame, terms: DataFrame, n_docs: int) -> DataFrame:
    """``(term, weight)`` of ``terms``: the rarer a term, the more it weighs."""
    held = index.filter("term is not null").select("term", "n_docs").join(terms.select("term").distinct(), "term")
    return held.groupBy("term").agg(
        F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).cast("long").alias("weight"))


def search(index: DataFrame, items: DataFrame, k: int = 50, block_queries: int = BLOCK_QUERIES, first_read: int = FIRST_READ) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of ``index`` with the highest scores above 0 for each row of ``items``.

    A term adds its weight times ``10**9 * tf / (1000 * tf + 20 * m)``, where ``tf`` counts it in the document and ``m`` is 50 plus
    50 times the document's length by the mean length; all in integers, rounded down. Equal scores are ranked by ascending
    ``doc_id``, nulls last. Repeated documents are ranked each, repeated items answered each. Texts that are null or have no terms
    find nothing and are never found. Other columns are not read.
    """

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[*dict.fromkeys(words_of(x.as_py()))] for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])

    queries = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    item_type, name_type = queries.schema["item_id"].dataType.simpleString(), index.schema["names"].dataType.elementType
    queries = saved(queries.mapInArrow(terms_of, f"item_id {item_type}, terms array<binary>").withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = -(-queries.count() // block_queries) or 1
    n_docs, n_words = index.filter("term is null").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_docs", "n_words"))).first()
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    terms = queries.select("query", block, F.explode("terms").alias("term"))
    wanted = terms.groupBy("term", "block").agg(F.collect_list("query").alias("queries"))  # a block's queries at most
    wanted = saved(wanted.join(_weights(index, terms, n_docs), "term"), "query_terms")

    def of(group: pd.DataFrame) -> pd.DataFrame:
        documents = group["term"].isna()
        whole = group[documents].iloc[0]
        names, lengths = pd.Series(list(whole["names"]), dtype=object), np.frombuffer(whole["counts"], np.uint32).astype(np.int64)
        order = np.empty(len(names), np.int64)
        order[names.sort_values(na_position="last", kind="stable").index] = np.arange(len(names))
        means = 50 + 50 * lengths * n_docs // max(1, n_words)
        lists = defaultdict(list)
        for r in group[~documents].itertuples():
            places, tf = np.frombuffer(r.places, np.uint32), np.frombuffer(r.counts, np.uint32).astype(np.int64)
            impacts = int(r.weight) * (1_000_000_000 * tf // (1000 * tf + 20 * means[places]))
            by_impact = np.argsort(-impacts, kind="stable")
            for query in r.queries:
                lists[query].append((places[by_impact], impacts[by_impact]))
        found = []
        for query, own in lists.items():
            winners, scores = best_documents(own, order, k, first_read)
            found.append(pd.DataFrame({"query": query, "doc_id": names.iloc[winners].to_numpy(), "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "score": []})

    lists = index.filter("term is not null").join(wanted, "term").select("bundle", "block", "term", "weight", "queries", "places", "counts", "names")
    documents = index.filter("term is null").select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "term", F.lit(None).cast("long").alias("weight"),
        F.lit(None).cast("array<long>").alias("queries"), "places", "counts", "names")
    best = lists.unionByName(documents).groupBy("bundle", "block").applyInPandas(of, f"query long, doc_id {name_type.simpleString()}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the 50 documents that are most like it in their words, best first."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"), k=50)
