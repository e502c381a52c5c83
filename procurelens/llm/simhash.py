"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint of its word shingles. Two texts are linked when their fingerprints differ in at most
``radius`` bits. Candidates come from ``2^(radius+1) - 1`` bit masks laid out so that every pair within the radius agrees
on all bits of at least one mask: no link is missed. Equal fingerprints are merged before the search, so a large group of
copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.components import connected_components
from procurelens.llm.storage import id_and_text, saved
from procurelens.sources.tables import read_table

#: Most distinct fingerprints that are compared with each other inside one bucket; fuller buckets are divided first.
BUCKET_ROWS = 4096


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).

    Letters A-Z are lowered and words end at ASCII white space. Repeated shingles count each time. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(words) - n + 1)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` (with a ``text`` column) with the column ``fingerprint``, a long, in place of the text."""
    rest = [c for c in docs.columns if c != "text"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words_per_shingle) for x in batch.column("text").cast(pa.binary())]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), prints], [*rest, "fingerprint"])

    kept = docs.select(*rest).schema.add("fingerprint", "long")
    return docs.mapInArrow(of, kept)


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits such that any ``radius`` bits are all outside at least one of them.

    Bit i carries a non-zero vector of ``radius + 1`` binary digits, and mask v holds the bits whose vector has an odd
    product with v. ``radius`` vectors never span the whole space, so some v is orthogonal to all of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _finer(mask: int, radius: int) -> list[int]:
    """``mask`` with one of ``radius + 1`` parts of its missing bits added: a close pair agrees on one part at least."""
    missing = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in missing[part :: radius + 1]) for part in range(radius + 1)]


def _keyed(rows: DataFrame, finer: dict[int, list[int]]) -> DataFrame:
    """Each fingerprint of ``rows`` once for every mask that follows the mask ``of``."""
    table = F.create_map(*(x for of, masks in finer.items() for x in (
        F.lit(_signed(of)), F.array(*(F.lit(_signed(m)) for m in masks)))))
    masked = rows.select(F.explode(table[F.col("of")]).alias("mask"), "fingerprint")
    return masked.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")


def buckets(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(mask, key, fingerprint)``: the distinct fingerprints under each mask; close pairs share a bucket.

    Buckets of more than ``bucket_rows`` are divided by further bits until none is left. A mask that leaves room for no
    more fingerprints than that is final, so this ends after a few rounds.
    """
    rows, finer, done = prints.select(F.lit(0).cast("long").alias("of"), "fingerprint"), {0: covering_masks(radius)}, []
    while True:
        keyed = _keyed(rows, finer)
        final = [_signed(m) for masks in finer.values() for m in masks if 2 ** (64 - m.bit_count()) <= bucket_rows]
        sizes = keyed.filter(~F.col("mask").isin(final)).groupBy("mask", "key").count()
        full = saved(sizes.filter(F.col("count") > bucket_rows).drop("count"), "full_buckets")
        hot = [r["mask"] % 2**64 for r in full.select("mask").distinct().collect()]
        if not hot:
            return reduce(DataFrame.unionByName, [*done, keyed])
        done.append(keyed.join(full, ["mask", "key"], "left_anti"))
        rows = keyed.join(full, ["mask", "key"], "left_semi").select(F.col("mask").alias("of"), "fingerprint")
        rows, finer = saved(rows, "divided_buckets"), {m: _finer(m, radius) for m in hot}


def _close_rows(values: np.ndarray, same: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows a < b of the same bucket within ``radius`` bits. Buckets are consecutive; ``same`` numbers them."""
    a, b, lag, at = [], [], 1, np.arange(len(values))
    while len(at := at[at + lag < len(values)]) and len(at := at[same[at] == same[at + lag]]):
        near = at[np.bitwise_count(values[at] ^ values[at + lag]) <= radius]
        a.append(near)
        b.append(near + lag)
        lag += 1
    return np.concatenate([*a, at[:0]]), np.concatenate([*b, at[:0]])


def links(keyed: DataFrame, radius: int) -> DataFrame:
    """Links between close fingerprints, enough of them to connect all that are close within a bucket.

    A bucket of n rows gives n - 1 links at most, however many of its pairs are close.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)  # a bucket may go on in the next batch
        for batch in chain(batches, [None]):
            rows = [rest] if batch is None else [rest, np.stack([c.to_numpy() for c in batch.columns])]
            rows = np.concatenate(rows, axis=1)
            if not rows.shape[1]:
                continue
            first = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            end = rows.shape[1] if batch is None else np.flatnonzero(first)[-1]
            values, rest = rows[2, :end], rows[:, end:]
            a, b = _close_rows(values, np.cumsum(first[:end]), radius)
            root = np.arange(len(values))
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                root = root[root]
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], ["u", "v"])

    dealt = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.mapInArrow(of, "u long, v long").distinct()


def fingerprint_groups(found: DataFrame, radius: int = 2) -> DataFrame:
    """``(fingerprint, group)`` for each distinct fingerprint of ``found``; ``group`` is the smallest one reachable."""
    prints = saved(found.select("fingerprint").distinct(), "distinct_fingerprints")
    joined = connected_components(links(buckets(prints, radius), radius))
    return prints.join(joined, prints["fingerprint"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own included. Null texts count as empty ones,
    and all texts without words are linked. A null id is no candidate for the smallest; a group that has no other gets
    null. Repeated rows stay rows of their own. Other columns are not read. An empty table gives no rows.
    """
    found = saved(fingerprints(id_and_text(docs, id_column, text_column), words_per_shingle), "fingerprints")
    groups = saved(fingerprint_groups(found, radius), "fingerprint_groups")
    least = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    ids = least.groupBy("group").agg(F.min("least").alias("component_id"))
    return found.join(groups.join(ids, "group"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id, nulls last.

    Of rows with the same id, the one with the smaller hash of all its columns stays; identical rows stay once.
    """
    row = [F.xxhash64(*docs.columns).alias("row_hash"), F.hash(*docs.columns).alias("row_check")]
    texts = docs.select("doc_id", *row, F.coalesce("text", F.lit("")).alias("text"))
    found = saved(fingerprints(texts, words_per_shingle), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "row_check")
    first = found.groupBy("fingerprint").agg(F.min(order).alias("first")).join(fingerprint_groups(found, radius), "fingerprint")
    first = first.groupBy("group").agg(F.min("first").alias("first")).select("first.row_hash", "first.row_check")
    kept = docs.select("*", *row).join(first, ["row_hash", "row_check"], "left_semi")
    return kept.dropDuplicates(["row_hash", "row_check"]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, fingerprints at most two bits apart."""
    groups = near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
