"""Log-probabilities of texts under a probabilistic suffix tree over words.

The root of the tree is the distribution of single words. Below it stand contexts of one to ``DEPTH`` preceding words that
are seen ``LEAST_COUNT`` times. A context stays when the words that follow it differ enough from those that follow its
shorter form. It names the words seen ``LEAST_NAMED`` times after it whose own frequency differs from that after the shorter
form; all others share the rest in proportion to the shorter context. A word is scored in the state of the longest context that precedes it. The rules are the same at every size of the
corpus, so the tree grows with it.

Words and runs of words are known by 64-bit hashes. The logarithm of a word's probability is a sum over the runs that end with
it: what each run adds as a context for any word, and what it adds for the last word that its context names. So the tree is a
table with one row per run. Tasks hold its ``HELD_KEYS`` most frequent rows; the rest stays distributed in slices by key. What
texts ask of a slice travels as one array per part of the texts, and its answers come back as one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

DEPTH = 3
#: How often a context, and a word that it names, must be seen.
LEAST_COUNT, LEAST_NAMED = 32, 4
#: Least gain in log-likelihood (natural) for which a context stays, and the count by which a context trusts its shorter form.
LEAST_GAIN, TRUST = 20.0, 4.0
#: Least gain for which a context names a word.
LEAST_WORD_GAIN = 3.0
#: Rows of the tree that every task holds, at 24 bytes each.
HELD_KEYS = 2_000_000
#: The key of the token after the last word of a text.
END = np.uint64(xxh64_intdigest(b"\n", 42))
#: Bytes of text that a task works on at a time; a longer text makes up a larger part by itself.
PART_BYTES = 6 << 20
#: Words up to this many bytes are hashed together, eight bytes at a time.
SHORT_WORD = 64
#: Which bytes are white space.
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: The first 0 to 8 bytes of a 64-bit integer.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Tokens of the corpus for which the rest of the tree gets another slice.
SLICE_TOKENS = 4_000_000
#: Tokens of the corpus for which followers are counted in another slice.
COUNTED_TOKENS = 2_000_000
#: A run that is looked up in a slice: its text's place in the part, whether it is a single word, and whether a word follows.
ASKED = np.dtype([("key", "<u8"), ("text", "<u4"), ("is_word", "?"), ("followed", "?")])
#: What the runs of a slice add up to in one text.
ANSWER = np.dtype([("text", "<u4"), ("n_known", "<u4"), ("base", "<f8"), ("added", "<f8")])
#: Bits by which the hash of a run turns for each further word.
TURN = 13
#: The bits of a ``KeyFilter``: per key, and at most, as powers of two.
KEY_BITS, MOST_BITS = 4, 28


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Other keys, one for each, in which every bit depends on all bits of the given one."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ keys >> np.uint64(33)) * np.uint64(factor)
    return keys ^ keys >> np.uint64(33)


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and the keys of all tokens: words between ASCII white space with A-Z lowered, and the ends."""
    joined = b"\n".join(texts).lower() + bytes(8)
    blank = BLANK[np.frombuffer(joined, np.uint8, len(joined) - 8)]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    from_each_byte = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    keys, open_words = sizes.astype(np.uint64), np.flatnonzero(sizes <= SHORT_WORD)
    for done in range(0, SHORT_WORD, 8):
        left = sizes[open_words] - done
        piece = from_each_byte[begins[open_words] + done] & FIRST_BYTES[np.minimum(left, 8)]
        keys[open_words] = _mixed(_mixed(keys[open_words]) ^ piece)
        open_words = open_words[left > 8]
    for word in np.flatnonzero(sizes > SHORT_WORD):
        keys[word] = xxh64_intdigest(joined[begins[word] : begins[word] + sizes[word]], 42)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    ends = np.searchsorted(begins, text_ends) + np.arange(len(texts))
    tokens = np.full(len(keys) + len(texts), END)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word] = keys
    return np.r_[0, ends[:-1] + 1], tokens


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of ``batch`` in parts: the first text's place, where each text starts, and the keys of all tokens."""
    first, found, held = 0, [], 0
    for place, text in enumerate(batch.column("text").cast(pa.binary()), 1):
        found.append(text.as_py())
        held += len(found[-1])
        if held >= PART_BYTES or place == len(batch):
            yield first, *token_keys(found)
            first, found, held = place, [], 0


def _turned(keys: np.ndarray, by: int = TURN) -> np.ndarray:
    return keys << np.uint64(by) | keys >> np.uint64(64 - by)


def _turned_column(key: Column, by: int = TURN) -> Column:
    return F.shiftleft(key, by).bitwiseOR(F.shiftrightunsigned(key, 64 - by)) if by else key


def _runs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the places where runs within one text start, and their keys."""
    places, keys, goes_on = np.arange(len(words)), words, words != END
    for length in range(1, DEPTH + 2):
        yield places, keys
        longer = goes_on[places + length - 1]
        places = places[longer]
        keys = _turned(keys[longer]) ^ words[places + length]


class KeyFilter:
    """Tells which keys may be in a table, in bounded memory. It errs only towards yes, more often in very large tables."""

    def __init__(self, keys: DataFrame):
        self.power = min(MOST_BITS, max(10, keys.count().bit_length() + KEY_BITS))
        slots = F.explode(F.array(*(F.shiftrightunsigned(_turned_column(F.col("key"), by), 64 - self.power) for by in (0, 32))))
        bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
        blocks = keys.select(slots.alias("slot")).groupBy(F.shiftright("slot", 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (self.power - 6), np.uint64)
        self.bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for turned in (keys, _turned(keys, 32)):
            slots = turned >> np.uint64(64 - self.power)
            found &= (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


@dataclass
class SuffixTree:
    """The most frequent rows of the tree by ascending key, and which of the other runs are in the distributed table.

    ``own`` is what a run adds for its last word, and ``after`` what it adds for any word that follows it.
    """

    tokens: int
    distinct: int
    keys: np.ndarray
    own: np.ndarray
    after: np.ndarray
    held: KeyFilter
    rarer_words: KeyFilter
    rarer_runs: KeyFilter

    def unseen(self) -> float:
        """The log10 probability of a word outside the vocabulary."""
        return log10(0.5) - _smoothing(self.tokens, self.distinct)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are held, and in which rows."""
        asked = np.flatnonzero(self.held.has(keys))
        asked = asked[np.argsort(keys[asked])]  # neighbouring keys are found several times faster one after the other
        rows = np.searchsorted(self.keys, keys[asked])
        rows[rows == len(self.keys)] = 0
        same = self.keys[rows] == keys[asked] if len(self.keys) else np.zeros(len(rows), bool)
        return asked[same], rows[same]


def _smoothing(tokens: int, distinct: int) -> float:
    return log10(tokens + 0.5 * (distinct + 1))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)`` per distinct token."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in _parts(batch):
                keys, counts = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return texts.select("text").mapInArrow(of, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _followers(texts: DataFrame, length: int, contexts: KeyFilter, seen: KeyFilter, tokens: int) -> DataFrame:
    """``(context, word, n)``: how often a word follows a context of ``length`` words in texts of ``tokens`` tokens.

    Only runs whose context is in ``contexts`` and whose shorter form is in ``seen`` are counted. Their counts travel as arrays,
    one row per part of the texts and slice. A slice holds some of the contexts with some of the words, so that no frequent
    context has all its followers in one; within it contexts are sorted, so that their repeats compress well.
    """
    side = np.uint64(1 + isqrt(tokens // COUNTED_TOKENS))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in _parts(batch):
                runs = _runs(words)
                for _ in range(length):
                    places, keys = next(runs)
                at = np.zeros(len(words), np.uint64)
                at[places] = keys
                places, longer = next(runs)
                kept = contexts.has(at[places]) & seen.has(at[places + 1])
                places = places[kept]
                longer, order = longer[kept], np.argsort(longer[kept])
                new = np.flatnonzero(np.diff(longer[order], prepend=~longer[order[:1]]))
                counts, first = np.diff(new, append=len(order)), places[order[new]]
                context, word = at[first], words[first + length]
                slice_of = (context >> np.uint64(40)) % side * side + (word >> np.uint64(40)) % side
                order = np.lexsort((context, slice_of))
                slice_of = slice_of[order]
                starts = np.flatnonzero(np.diff(slice_of, prepend=~slice_of[:1]))
                offsets = pa.array(np.append(starts, len(order)), pa.int32())
                lists = (pa.ListArray.from_arrays(offsets, x[order]) for x in (context.view(np.int64), word.view(np.int64), counts))
                yield pa.RecordBatch.from_arrays([pa.array(slice_of[starts].view(np.int64)), *lists], ["slice", "context", "word", "n"])

    def totals(found: pa.Table) -> pa.Table:
        context, word, n = (pc.list_flatten(found[name]).to_numpy() for name in ("context", "word", "n"))
        longer = _turned(context.view(np.uint64)) ^ word.view(np.uint64)
        order = np.argsort(longer)
        new = np.flatnonzero(np.diff(longer[order], prepend=~longer[order[:1]]))
        n = np.add.reduceat(n[order], new)
        often = n >= LEAST_NAMED
        first = order[new[often]]
        return pa.table({"context": context[first], "word": word[first], "n": n[often]})

    counted = texts.select("text").mapInArrow(of, "slice long, context array<long>, word array<long>, n array<long>")
    return counted.groupBy("slice").applyInArrow(totals, "context long, word long, n long")


def _grown(followers: DataFrame, runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The runs that are longer by a word than ``runs``, and ``(key, n, after)`` of the contexts that stay.

    Runs are ``(key, first, n, chance, own)``: their first word, their count, and the log10 probability of their last word after
    the others. A context's words mix their own counts with the probability in its shorter form.
    """
    contexts = runs.filter(F.col("n") >= LEAST_COUNT).select(F.col("key").alias("context"), "first", F.col("n").alias("total"))
    rest = F.col("context").bitwiseXOR(_turned_column(F.col("first"), TURN * (length - 1)))
    named = followers.join(contexts, "context").withColumn("shorter", _turned_column(rest).bitwiseXOR(F.col("word")))
    named = named.join(runs.select(F.col("key").alias("shorter"), F.col("chance").alias("before")), "shorter")
    before = F.pow(F.lit(10.0), "before")
    named = saved(named.select(
        _turned_column(F.col("context")).bitwiseXOR(F.col("word")).alias("key"), "first", "n", "context", "total", "before",
        F.log10((F.col("n") + TRUST * before) / (F.col("total") + TRUST)).alias("mixed")), "runs")
    mixed = F.pow(F.lit(10.0), "mixed")
    differs = F.col("total") * (mixed * F.ln(mixed / before) - mixed + before) >= LEAST_WORD_GAIN
    sums = named.filter(differs).groupBy("context", "total").agg(
        (1 - F.sum(mixed)).alias("left"), (1 - F.sum(before)).alias("left_before"), F.sum("n").alias("met"),
        F.sum(F.col("n") * (F.col("mixed") - F.col("before"))).alias("gain"))
    # with nothing but named words, what rounding leaves says nothing about the others
    share = F.when(F.least("left", "left_before") < 1e-9, 0.0).otherwise(F.log10(F.col("left") / F.col("left_before")))
    stay = sums.withColumn("after", share).filter(
        (F.col("gain") + (F.col("total") - F.col("met")) * F.col("after")) * F.ln(F.lit(10.0)) >= LEAST_GAIN)
    stay = saved(stay.select("context", "total", "after"), "contexts")
    longer = named.join(stay.select("context", "after"), "context", "left").select(
        "key", "first", "n",
        F.when(F.col("after").isNotNull() & differs, F.col("mixed")).otherwise(F.col("before") + F.coalesce("after", F.lit(0.0))).alias("chance"),
        F.when(differs, F.col("mixed") - F.col("before") - F.col("after")).alias("own"))
    return saved(longer, "runs"), stay.select(F.col("context").alias("key"), F.col("total").alias("n"), "after")


def train(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """What tasks hold of the tree of all ``texts``, and the table ``(key, own, after)`` of the rest.

    The tree grows by one word of context per pass over the texts.
    """
    words = saved(_word_counts(texts), "vocabulary")
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    chance = F.log10(F.col("n") + 0.5) - _smoothing(tokens, distinct)
    runs = words.select("key", F.col("key").alias("first"), "n", chance.alias("chance"), chance.alias("own"))
    none = F.lit(None).cast("double")
    rows = [runs.select("key", "n", "own", none.alias("after"), F.lit(True).alias("word"))]
    for length in range(1, DEPTH + 1):
        contexts, seen = (KeyFilter(runs.filter(F.col("n") >= least)) for least in (LEAST_COUNT, LEAST_NAMED))
        runs, stay = _grown(saved(_followers(texts, length, contexts, seen, tokens), "followers"), runs, length)
        rows.append(runs.filter("own IS NOT NULL").select("key", "n", "own", none.alias("after"), F.lit(False).alias("word")))
        rows.append(stay.select("key", "n", none.alias("own"), "after", F.lit(False).alias("word")))
    table = saved(reduce(DataFrame.unionByName, rows).groupBy("key").agg(
        F.floor(8 * F.log2(F.max("n"))).alias("level"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("own"),
        F.coalesce(F.sum("after"), F.lit(0.0)).alias("after"), F.max("word").alias("word")), "suffix_tree")
    least, held = 8 * 64, 0
    for level, n in sorted(table.groupBy("level").count().collect(), reverse=True):
        if (held := held + n) > HELD_KEYS:
            break
        least = level
    top, rest = table.filter(F.col("level") >= least), table.filter(F.col("level") < least)
    found = top.select("key", "own", "after").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    tree = SuffixTree(tokens, distinct, keys[order], found["own"].to_numpy()[order], found["after"].to_numpy()[order],
                      KeyFilter(top), KeyFilter(rest.filter("word")), KeyFilter(rest.filter("NOT word")))
    return tree, rest.select("key", "own", "after")


def score(docs: DataFrame, tree: SuffixTree, rest: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` per row of ``docs``.

    ``n_known`` tokens are in the vocabulary; ``base_score`` is the log10 probability of the words by themselves and ``score``
    that in their contexts. Null texts count as empty ones and have the end alone. Repeated rows are rows of their own.
    """
    known, unseen, slices = docs.sparkSession.sparkContext.broadcast(tree), tree.unseen(), 1 + tree.tokens // SLICE_TOKENS
    docs = id_and_text(docs)
    figures = "text int, n_tokens long, n_known long, base double, added double"
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(f"part long, {figures}, slice long, asked binary")])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, tree, part = to_arrow_schema(schema), known.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, starts, words in _parts(batch):
                base, added, n_known = (np.zeros(len(words), kind) for kind in (float, float, np.int64))
                sizes = np.diff(starts, append=len(words))
                text, asked = np.repeat(np.arange(len(starts)), sizes), []
                for length, (places, keys) in enumerate(_runs(words), 1):
                    at, rows = tree.find(keys)
                    followed = words[places + length - 1] != END
                    (base if length == 1 else added)[places[at]] += tree.own[rows]
                    added[places[at]] += tree.after[rows] * followed[at]
                    rarer = (tree.rarer_words if length == 1 else tree.rarer_runs).has(keys)
                    rarer[at] = False
                    if length == 1:
                        n_known[at] = 1
                        base[(n_known == 0) & ~rarer] = unseen
                    asked.append(np.empty(rarer.sum(), ASKED))
                    for name, values in (("key", keys), ("text", text[places]), ("followed", followed)):
                        asked[-1][name] = values[rarer]
                    asked[-1]["is_word"] = length == 1
                asked = np.concatenate(asked)
                slice_of = (asked["key"] >> np.uint64(40)) % np.uint64(slices)
                order = np.argsort(slice_of, kind="stable")
                asked, slice_of = asked[order], slice_of[order]
                new = np.flatnonzero(np.diff(slice_of, prepend=~slice_of[:1]))
                sums = (np.add.reduceat(x, starts) for x in (n_known, base, added))
                for columns in (
                    {"doc_id": batch.column("doc_id").slice(first, len(starts)), "text": np.arange(len(starts)), "n_tokens": sizes,
                     **dict(zip(("n_known", "base", "added"), sums))},
                    {"slice": slice_of[new], "asked": [x.tobytes() for x in np.split(asked, new[1:])] if len(new) else []},
                ):
                    rows = len(next(iter(columns.values())))
                    columns["part"] = np.full(rows, part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in arrow], schema=arrow)
                part += 1

    def answers(asked: pa.Table, rows: pa.Table) -> pa.Table:
        # the last key stands for all that are not found
        keys = np.append(rows["key"].to_numpy().view(np.uint64), ~np.uint64(0))
        order = np.argsort(keys)
        keys, own, after = keys[order], *(np.append(rows[name].to_numpy(), 0.0)[order] for name in ("own", "after"))
        found = []
        for runs in asked["asked"]:
            runs = np.frombuffer(runs.as_buffer(), ASKED)
            at = np.searchsorted(keys, runs["key"])
            met, is_word = keys[at] == runs["key"], runs["is_word"]
            own_of, after_of = np.where(met, own[at], is_word * unseen), np.where(met & runs["followed"], after[at], 0.0)
            texts, text = np.unique(runs["text"], return_inverse=True)
            answer = np.empty(len(texts), ANSWER)
            answer["text"], answer["n_known"] = texts, np.bincount(text, met & is_word)
            answer["base"], answer["added"] = np.bincount(text, own_of * is_word), np.bincount(text, own_of * ~is_word + after_of)
            found.append(answer.tobytes())
        return pa.table({"part": asked["part"], "answer": pa.array(found, pa.binary())})

    def totals(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.sort_by("text")
        n_known, base, added = (texts[name].to_numpy().copy() for name in ("n_known", "base", "added"))
        for answer in found["answer"]:
            answer = np.frombuffer(answer.as_buffer(), ANSWER)
            for sums, name in ((n_known, "n_known"), (base, "base"), (added, "added")):
                sums[answer["text"]] += answer[name].astype(sums.dtype)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"], "n_known": n_known, "base_score": base, "score": base + added})

    met = saved(docs.mapInArrow(of, schema), "asked_runs")
    rest = rest.withColumn("slice", F.shiftrightunsigned("key", 40) % slices)
    found = met.filter("slice IS NOT NULL").select("slice", "part", "asked").groupBy("slice").cogroup(rest.groupBy("slice")).applyInArrow(
        answers, "part long, answer binary")
    scores = StructType([schema["doc_id"], *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    return met.filter("slice IS NULL").drop("slice", "asked").groupBy("part").cogroup(found.groupBy("part")).applyInArrow(totals, scores)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is under a model of four fifths of the documents; the other fifth can test it."""
    docs, part = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    tree, rest = train(id_and_text(docs.filter(part != 1)))
    return score(docs, tree, rest).select(
        "doc_id", (part == 1).alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")
