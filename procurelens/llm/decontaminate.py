"""Benchmark passages in training text, found with a generalised suffix automaton of the benchmark's words.

The automaton holds every run of words of every item. Training words stream through it; at each word the longest run that
ends there is known, and with it every window of an item that ends there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

#: Words are runs of digits, letters and characters outside ASCII; A-Z is lowered and all else separates them.
_WORDS = bytes(c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

#: Bytes of item texts that one automaton takes, and so that one broadcast holds; more items make more automata.
MAX_ITEM_BYTES = 4_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` (first word, end), which are in order."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORDS))]
    for first, end in reversed(spans):
        text = text[: places[first][0]] + text[places[end - 1][1] :]
    return text


class PassageIndex:
    """Generalised suffix automaton over the words of items, with the states at which a window of an item ends.

    A window is ``window`` consecutive words of an item, or the whole item when it has fewer.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = 10):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words_of(text)) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.words = {word for _, words in texts for word in words}
        self.shortest = min((min(window, len(words)) for _, words in texts), default=0)
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for item, words in texts:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.step[state][word]
                if at >= size:
                    end = state
                    while self.length[self.link[end]] >= size:
                        end = self.link[end]
                    self.windows.setdefault(end, {}).setdefault(size, set()).add(item)
        self.next_window = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.next_window[state] = state if state in self.windows else self.next_window[self.link[state]]

    def _state(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word`` that holds no run longer than those of ``state`` and one word; made when missing."""
        old = self.step[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.step[old]))
        self.link[old] = new
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """The merged spans (first word, end) that windows cover, and the items they come from.

        Only runs of item words at least as long as the shortest window can hold one; the others are passed over.
        """
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        known = bytes(map(self.words.__contains__, words))
        run = b"\x01" * self.shortest
        at = known.find(run) if run else -1
        while at >= 0:
            state = matched = 0
            while at < len(words) and known[at]:
                word = words[at]
                while word not in self.step[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state, matched, at = self.step[state][word], matched + 1, at + 1
                end = self.next_window[state]
                while end > 0:
                    for size, items in self.windows[end].items():
                        if size <= matched:
                            found |= items
                            first = at - size
                            while spans and spans[-1][1] >= first:
                                first = min(first, spans.pop()[0])
                            spans.append((first, at))
                    end = self.next_window[self.link[end]]
            at = known.find(run, at)
        return spans, found

    def without_passages(self, text: bytes, max_coverage: float) -> bytes | None:
        """``text`` without its benchmark passages; None if they make up more than ``max_coverage`` of its words."""
        words = words_of(text)
        spans, _ = self.find(words)
        if sum(end - first for first, end in spans) > max_coverage * len(words):
            return None
        while spans:
            text = without_spans(text, spans)
            spans, _ = self.find(words_of(text))  # what now stands side by side may be a passage again
        return text


def _pieces(text: bytes, window: int) -> Iterator[bytes]:
    """``text``, or when one automaton can't take it, runs of its words that share ``window - 1`` words, so no window is lost."""
    if len(text) <= MAX_ITEM_BYTES:
        yield text
        return
    words, first, end = words_of(text), 0, 0
    while end < len(words):
        first, end, size = max(0, end - window + 1), max(0, end - window + 1), 0
        while end < len(words) and (size < MAX_ITEM_BYTES or end - first < window):
            size += len(words[end]) + 1
            end += 1
        yield b" ".join(words[first:end])


def passage_indexes(items: DataFrame, window: int = 10, id_column: str = "item_id", text_column: str = "text") -> Iterator[PassageIndex]:
    """Automata that hold all items together, each of about ``MAX_ITEM_BYTES`` at most; one without windows if there are no items."""
    part: list[tuple[str | None, bytes]] = []
    size = 0
    for item, text in id_and_text(items, id_column, text_column).select(F.col("doc_id").cast("string"), "text").toLocalIterator():
        for piece in _pieces(text.encode(), window):
            if part and size + len(piece) > MAX_ITEM_BYTES:
                yield PassageIndex(part, window)
                part, size = [], 0
            part.append((item, piece))
            size += len(piece)
    yield PassageIndex(part, window)


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            first, end = out[-1][0], max(end, out.pop()[1])
        out.append((first, end))
    return out


def _search(texts: DataFrame, index: PassageIndex) -> DataFrame:
    """``texts`` with the passages of one more automaton in ``spans`` (first word, end, first word, ...) and ``item_ids``."""
    known, names = texts.sparkSession.sparkContext.broadcast(index), texts.columns

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, ids = [], [], []
            for text, old, items in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()):
                words = words_of(text.as_py())
                new, found = known.value.find(words)
                n_words.append(len(words))
                spans.append([x for span in _united([*zip(old[::2], old[1::2]), *new]) for x in span])
                ids.append(sorted(found.union(items) - {None}))
            made = {"n_words": pa.array(n_words, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())), "item_ids": pa.array(ids, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([made[x] if x in made else batch.column(x) for x in names], names)

    return texts.mapInArrow(of, texts.schema)


def _searched(texts: DataFrame, indexes: Iterator[PassageIndex]) -> DataFrame:
    """``texts`` with ``n_words``, ``spans`` and ``item_ids`` over all automata. Tasks hold one of them at a time."""
    none = {"n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<long>"), "item_ids": F.array().cast("array<string>")}
    found, index = texts.withColumns(none), next(indexes)
    for following in indexes:
        found, index = saved(_search(found, index), "passages"), following
    return _search(found, index)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)`` per row of ``docs``: its words, those inside passages, and the passages' items.

    Null texts have no words. Items without words have no windows; those without an id count as hits but are not listed;
    repeated ids are listed once. Ids are strings in code point order.
    """
    found = _searched(id_and_text(docs), passage_indexes(items, window))
    return found.select("doc_id", "n_words", _covered().alias("n_hit"), "item_ids")


def _covered() -> Column:
    """The number of words inside ``spans``: ends count for, first words against."""
    signed = F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; documents that are mostly such passages go.

    A document goes when passages cover more than ``max_coverage`` of its words. Null texts and all other columns stay as
    they are.
    """
    indexes = passage_indexes(items, window)
    index, second = next(indexes), next(indexes, None)
    if second is not None:
        return _remove_by_parts(docs, items, chain([index, second], indexes), window, max_coverage)
    known, place = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index("text")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place).cast(pa.binary())
            new = [None if x is None else known.value.without_passages(x, max_coverage) for x in old.to_pylist()]
            texts = pa.array(new, pa.binary()).cast(batch.column(place).type)
            keep = pa.array([y is not None or not x.is_valid for x, y in zip(old, new)], pa.bool_())
            yield batch.set_column(place, batch.schema.field(place), texts).filter(keep)

    return docs.mapInArrow(of, docs.schema)


def _remove_by_parts(docs: DataFrame, items: DataFrame, indexes: Iterator[PassageIndex], window: int, max_coverage: float) -> DataFrame:
    """``remove_passages`` with several automata: all of them search a text before it is cut, and again after each cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, spans = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()
            new = pa.array([without_spans(x, [*zip(s[::2], s[1::2])]) for x, s in zip(old, spans)], pa.binary())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), new.cast(batch.column(place).type))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    left, done = docs.filter(F.col("text").isNotNull()).select(row, "text"), [docs.filter(F.col("text").isNull())]
    while True:
        found = saved(_searched(left, indexes), "passages")
        if len(done) == 1:
            found = found.filter(_covered() <= max_coverage * F.col("n_words"))
        done.append(found.filter(F.size("spans") == 0).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)))
        hit = found.filter(F.size("spans") > 0)
        if hit.isEmpty():
            return reduce(DataFrame.unionAll, done)
        left, indexes = saved(hit.mapInArrow(cut, hit.schema).select("row", "text"), "cut_texts"), passage_indexes(items, window)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in ten-word windows of the benchmark, and in which items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
