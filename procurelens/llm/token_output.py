"""Documents as token ids in files of directly addressable codes, in the order of their ids."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from procurelens.llm import direct_codes
from procurelens.llm.storage import create_file, id_and_text, open_file, saved
from procurelens.session import new_run_dir
from procurelens.sources.tables import read_table

#: Ids after which a task begins its next file, and most ids that a reader takes at once besides a longer document.
FILE_TOKENS = 8_000_000
#: Words whose ids a worker process remembers.
REMEMBERED_WORDS = 500_000


class WordEncoder:
    """Ids of texts for a lower-casing tokenizer that never joins characters across white space.

    Each word is encoded once and remembered. New words go to the tokenizer together. Those of letters only skip its
    search for word limits: each ends with the one id that closes a word. The others stand between separators whose own id
    no other word can have. A tokenizer of another kind gets whole texts.
    """

    SEPARATOR = "~"
    LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+").fullmatch

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already share the cores
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for word, i in self.tokenizer.get_vocab().items() if suffix and word.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.by_word = bool(suffix) and self._ids("Ab  cD,\n") == self._ids("ab") + self._ids("cd") + self._ids(",")

    def _ids(self, text: str, letters: bool = False) -> list[int]:
        return (self.letters if letters else self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Word by word the ids up to ``ends``, without the ``gap`` ids before each end."""
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word.encode()] = packed[start : end - 4 * gap]
            start = end

    def _learn(self, new: list[str]) -> None:
        letters = [w for w in new if self.LETTERS(w)]
        ids = np.array(self._ids(" ".join(letters), letters=True), "<u4")
        self._remember(letters, ids, np.flatnonzero(self.closing[ids]) + 1, 0)
        others = [w for w in new if not self.LETTERS(w)]
        self.known |= {w.encode(): np.array(self._ids(w), "<u4").tobytes() for w in others if self.SEPARATOR in w}
        others = [w for w in others if self.SEPARATOR not in w]
        ids = np.array(self._ids(f" {self.SEPARATOR} ".join([*others, ""])), "<u4")
        self._remember(others, ids, np.flatnonzero(ids == self._ids(self.SEPARATOR)[0]) + 1, 1)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit integers."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast([*map(bytes.decode, texts)], add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        # a combining accent may join a capital letter otherwise than a small one: such texts keep their capitals
        split = [(text if b"\xcc" in text or b"\xcd" in text else text.lower()).split() for text in texts]
        new = set().union(*split).difference(self.known)
        ended = [w for w in new if w[-1:] in b",." and w[:-1].isalpha()]  # letters and one mark: two words of the tokenizer
        new.difference_update(ended)
        new.update({w[:-1] for w in ended}.difference(self.known), (b",", b"."))
        self._learn([*map(bytes.decode, new)])
        self.known |= {w: self.known[w[:-1]] + self.known[w[-1:]] for w in ended}
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The worker process's encoder, which keeps the words it knows from one task to the next."""
    return WordEncoder(tokenizer_path)


def _groups(texts: Iterator, most: int = 1_000_000) -> Iterator[list]:
    """``texts`` in lists of about ``most`` bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    yield group


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` and write the ids to files below ``folder``; returns where each document's ids are.

    ``(doc_id, part, part_offset, file, first, n_tokens)``: parts are in ascending order of ``doc_id``, nulls first, equal
    ids by a hash of their texts; ``part_offset`` counts the ids before the document in its part and ``first`` those in its
    file. Each document ends with ``end_id``; a null or empty text has only that. Other columns are not read. A file name
    is never used twice, and the returned table, written when all is done, names only files of tasks that succeeded.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end, held, first, out = np.array([end_id], "<u4").tobytes(), [], 0, None

        def closed() -> pa.RecordBatch:
            for piece in codes.rest():
                out.write(piece)
            out.close()
            doc, before, start, n = zip(*held)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, doc_type), pa.array([part] * len(doc), pa.int32()), pa.array(before), pa.array([path] * len(doc)),
                 pa.array(start), pa.array(n)], ["doc_id", "part", "part_offset", "file", "first", "n_tokens"])

        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            names = iter(batch.column("doc_id").to_pylist())
            for texts in _groups(x.as_py() for x in batch.column("text").cast(pa.binary())):
                if not texts:
                    continue
                if out is None:
                    path, codes = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids", direct_codes.TokenWriter()
                    out = create_file(path)
                found = encoder.encode(texts)
                for packed in found:
                    n = len(packed) // 4 + 1
                    held.append((next(names), offset, first, n))
                    offset, first = offset + n, first + n
                out.write(codes.add(np.frombuffer(end.join([*found, b""]), "<u4")))
                if first >= FILE_TOKENS:
                    yield closed()
                    held, first, out = [], 0, None
        if out is not None:
            yield closed()

    docs = id_and_text(docs)
    kept = docs.select("doc_id").schema.add("part", "integer").add("part_offset", "long").add("file", "string").add(
        "first", "long").add("n_tokens", "long")
    order = ["doc_id", F.xxhash64("text")]
    return saved(docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(of, kept), "token_places")


def read_tokens(places: DataFrame) -> DataFrame:
    """``places`` with the column ``ids_crc32``: the CRC-32 of each document's ids, read back from the files.

    The ids count as little-endian unsigned 32-bit integers. Neighbouring documents are read together.
    """
    columns = places.columns

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            found, rows = [], list(zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))))
            at = 0
            while at < len(rows):
                end, n = at, 0
                while end < len(rows) and rows[end][0] == rows[at][0] and rows[end][1] == rows[at][1] + n and (
                        end == at or n + rows[end][2] <= FILE_TOKENS // 4):
                    n += rows[end][2]
                    end += 1
                if rows[at][0] != path:
                    path = rows[at][0]
                    file = open_file(path)
                    tokens = direct_codes.TokenFile(file.read_at, file.size())
                packed = memoryview(tokens.tokens(rows[at][1], n).tobytes())
                for _, first, own in rows[at:end]:
                    start = 4 * (first - rows[at][1])
                    found.append(zlib.crc32(packed[start : start + 4 * own]))
                at = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*columns, "ids_crc32"])

    files = max(1, places.select("file").distinct().count())
    dealt = places.repartition(files, "file").sortWithinPartitions("file", "first")
    return dealt.mapInArrow(of, dealt.select("*").schema.add("ids_crc32", "long"))


def token_output(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, file, first)`` after writing all of ``docs`` as one long row of ids.

    ``start`` is the number of ids of all documents before it. Files lie in a new folder below the shared one.
    """
    places = write_tokens(docs, tokenizer_path, new_run_dir(docs.sparkSession, "token_files"), end_id)
    parts = places.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per task
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = read_tokens(places).join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return starts.select("doc_id", (F.col("before") + F.col("part_offset")).alias("start"), "n_tokens", "ids_crc32", "file", "first")


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as token ids: where each begins, its length with the closing id 2, and a checksum of what was read back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_output(read_table(spark, folder, "documents"), path, end_id=2)
