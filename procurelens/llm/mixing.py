"""Mixing sources to target weights by cube-method balanced sampling.

Each document of a source has the same expected number of copies. Its whole part is taken; the fractional parts move
through the null space of the constraints, so that the number of documents and of words stays as expected while they turn
into 0 or 1. Blocks of documents do this side by side. The few documents that stay undecided meet in new blocks, round by
round, until a source has a single block. There a dozen documents of all sizes are left to a landing problem, which
takes the outcome nearest to the expected words.

Identical rows are one unit whose expected copies are those of all of them together, so one row repeated very often
is as little work as any other until its copies are handed out.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import saved
from procurelens.operators.prefix import ordered_ids
from procurelens.sources.tables import read_table

#: Documents that one task balances at a time.
BLOCK_ROWS = 5000
#: Documents of a source that are held back for the landing.
LANDING_ROWS = 12
#: Documents that a block leaves to the next round besides those it can't decide.
PASSED_ROWS = 64
#: Repeats of one row that a single task makes.
REPEATS = 10_000


def targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """``sources`` (source, source_size and others) with ``target``, the words to take of each.

    Targets are shares of the total by weight, none above ``max_repeats`` times the source's size. Sources by code point, null
    last, have the weights in turn. What is above a limit is shared by weight among the others, until none is above. Only the
    sums of each sharing go to the driver, so there may be any number of sources.
    """
    turns = ordered_ids(sources, [F.col("source").isNull(), F.col("source")], 0, "turn")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights)).cast("int"))
    most = F.col("source_size") * float(max_repeats)
    table = saved(turns.select(*sources.columns, weight.alias("weight"), most.alias("most")), "source_weights")
    share, known = 0.0, -1
    while True:
        full = F.col("weight") * share > F.col("most")
        total, taken, free, n_full = table.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))),
            F.count(F.when(full, 1))).first()
        if n_full == known or not free:
            return table.select(*sources.columns, F.when(full, F.col("most")).otherwise(F.col("weight") * share).alias("target"))
        share, known = max(share, (total - taken) / free), n_full


def fly(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The flight phase: ``chances`` moved to 0 or 1 but for two at most, their sum and their sum of sizes unchanged.

    Three undecided documents have one direction that keeps both sums. They move along it, up or down with odds that keep
    every chance as expected, until one is decided.
    """
    out, order = chances.astype(float), range(len(chances))
    draws, open_rows = iter(rng.random(len(chances))), []
    for row in order:
        if not 0 < out[row] < 1:
            continue
        open_rows.append(row)
        if len(open_rows) < 3:
            continue
        a, b, c = (int(sizes[i]) for i in open_rows)
        way = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        now = [float(out[i]) for i in open_rows]
        up = min((1 - p) / w if w > 0 else -p / w for p, w in zip(now, way) if w)
        down = min(p / w if w > 0 else (p - 1) / w for p, w in zip(now, way) if w)
        by = up if next(draws) * (up + down) < down else -down
        for i, p, w in zip(open_rows, now, way):
            p += by * w
            out[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        open_rows = [i for i in open_rows if 0 < out[i] < 1]
    return out


def land(chances: np.ndarray, sizes: np.ndarray, expected: float) -> np.ndarray:
    """The landing: of all outcomes of the undecided documents, that whose words come nearest to ``expected``.

    The number of documents stays within one of the expected. There are at most ``LANDING_ROWS + 2`` undecided documents. If
    one of them outweighs the others, decided documents change sides, large ones first, as far as the words come nearer.
    """
    out, rows = chances.copy(), np.flatnonzero((chances > 0) & (chances < 1))
    if len(rows):
        outcomes = np.arange(2 ** len(rows))[:, None] >> np.arange(len(rows)) & 1
        off = np.abs(outcomes @ sizes[rows] + np.floor(chances) @ sizes - expected)
        off[np.abs(outcomes.sum(axis=1) - chances[rows].sum()) > 1] = np.inf
        out[rows] = outcomes[off.argmin()]
        missing = expected - out @ sizes
        for row in np.argsort(-sizes, kind="stable"):
            change = sizes[row] * (1 - 2 * out[row])
            if abs(missing - change) < abs(missing) and change * missing > 0 and abs(change) <= abs(missing):
                out[row], missing = 1 - out[row], missing - change
    return out


def _balance(seed: int):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "row_hash"], ascending=False, kind="stable", ignore_index=True)
        draw = np.random.default_rng([seed, int(rows["group_seed"][0]) % 2**63])
        chance, sizes = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy()
        flying, expected = np.ones(len(rows), bool), float(chance @ sizes)
        held = LANDING_ROWS if rows["last"][0] else PASSED_ROWS  # documents of all sizes, to make up for what is still open
        first = 0 if rows["last"][0] else len(rows) // 20  # the largest are decided here
        flying[np.linspace(first, len(rows) - 1, held).astype(int)] = False
        chance[flying] = fly(chance[flying], sizes[flying], draw)
        return rows.assign(chance=land(chance, sizes, expected) if rows["last"][0] else chance)

    return of


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))


def _plan(docs: DataFrame, weights: tuple[float, ...], max_repeats: float, seed: int) -> DataFrame:
    """``(doc_id, row_hash, size, source_size, target, alike, copies)`` per different row: how often it occurs and is taken."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", _row_hash(docs).alias("row_hash"), F.col("source").cast("string").alias("source"), size.alias("size"))
    rows = saved(rows.groupBy("doc_id", "row_hash", "source", "size").agg(F.count("*").alias("alike")), "document_sizes")
    sources = rows.groupBy("source").agg(
        F.sum(F.col("size") * F.col("alike")).alias("source_size"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sources = targets(sources, weights, max_repeats).withColumnRenamed("source", "of")
    blocks = sources.agg(F.max("blocks")).first()[0]

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) * F.col("alike")
    left = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("whole", F.floor(expected + 1e-9))
    left = left.withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
    done: list[DataFrame] = []
    while blocks:
        block = F.pmod(F.xxhash64("doc_id", "row_hash", F.lit(len(done))), F.col("blocks"))
        dealt = left.withColumn("block", block)
        dealt = dealt.withColumns({"group_seed": F.xxhash64("source", "block"), "last": F.col("blocks") == 1})
        flown = saved(dealt.groupBy("source", "block").applyInPandas(_balance(seed), dealt.schema), "balanced_documents")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(flown.filter(~undecided).select(*left.columns))
        # A flight leaves two documents undecided at most, besides those passed on.
        left = flown.filter(undecided).select(*left.columns).withColumn("blocks", F.ceil(F.col("blocks") * (PASSED_ROWS + 2) / BLOCK_ROWS))
        blocks = math.ceil(blocks * (PASSED_ROWS + 2) / BLOCK_ROWS) if blocks > 1 else 0
    copies = F.col("whole") + F.col("chance").cast("long")
    return reduce(DataFrame.unionByName, done or [left]).select(
        "doc_id", "row_hash", "size", "source_size", "target", "alike", copies.alias("copies"))


def _repeated(rows: DataFrame, times: str, most: int) -> DataFrame:
    """Each row as often as its column ``times`` says, ``most`` at most, numbered from 0 in ``place``.

    Rows with more than ``REPEATS`` repeats are dealt to several tasks.
    """
    last = F.col(times) - 1
    few = rows.filter(F.col(times).between(1, REPEATS)).withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    if most <= REPEATS:
        return few
    parts = rows.filter(F.col(times) > REPEATS).withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(REPEATS).cast("long"))))
    dealt = parts.repartition(F.xxhash64("row_hash", "first"))
    many = dealt.withColumn("place", F.explode(F.sequence("first", F.least(F.col("first") + (REPEATS - 1), last)))).drop("first")
    return few.unionByName(many)


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """``(doc_id, row_hash, size, source_size, target, copies)`` per row of ``docs``: how often the mix takes it.

    The size is the number of words between ASCII white space; a null text has none. Targets follow ``targets``. A source's
    copies add up to its expected documents and words, as nearly as the last dozen documents allow. Runs over the same
    rows agree. Null sources are one source; repeated ids are rows of their own; identical rows share their copies evenly;
    ``row_hash`` is a hash of the whole row.
    """
    plan = _plan(docs, weights, max_repeats, seed)
    each = _repeated(plan, "alike", plan.agg(F.max("alike")).first()[0] or 0)
    copies = F.floor(F.col("copies") / F.col("alike")) + (F.col("place") < F.col("copies") % F.col("alike")).cast("long")
    return each.select("doc_id", "row_hash", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Identical rows share their copies."""
    plan = _plan(docs, weights, max_repeats, seed).select("row_hash", "copies").filter("copies > 0")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    once = docs.select(row, _row_hash(docs).alias("row_hash")).dropDuplicates(["row_hash"])
    return _repeated(once.join(plan, "row_hash"), "copies", plan.agg(F.max("copies")).first()[0] or 0).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes when their weights are 1, 2, 3 in turn."""
    plan = mix(read_table(spark, folder, "documents"), weights=(1, 2, 3), max_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
