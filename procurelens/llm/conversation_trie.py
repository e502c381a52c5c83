"""Conversations by the turns that they begin with: a trie whose nodes are distinct runs of first turns.

A turn is a digest of 16 bytes, a conversation the run of its turns' digests. Conversations are dealt to tasks in the order of
these keys, so nearly every subtree lies in one task, which counts it in an adaptive radix tree. Only the runs that begin a
task's first or last key may go on in its neighbours; there are no more of them than tasks times turns of two conversations.
They are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.radix_tree import WIDTH, RadixTree
from procurelens.llm.storage import saved
from procurelens.sources.tables import read_table

#: Most conversations, and most turns of theirs, that a task's tree is meant to hold.
TREE_KEYS, TREE_TURNS = 50_000, 500_000
NODES = """node_id binary, parent_id binary, depth long, n_convs long, conv_id long, parent_conv_id long, n_children long,
    n_leaves long, saved_tokens long, size long, open boolean"""


def digest(content: Column) -> Column:
    """The first 16 bytes of a SHA-256."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, WIDTH)


def turn_keys(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as structs of place, digest of role and text, and code points.

    Rows without a turn number come first. Rows with the same one are ordered by role and text, so repeated rows are
    repeated turns. A null role or text is an empty one. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text").cast("binary")
    turn = F.struct(F.row_number().over(order).alias("place"), digest(content).alias("digest"), F.length("text").alias("size"))
    return rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def with_shared_starts(conversations: DataFrame, every: int = 100, most: int = 5) -> DataFrame:
    """``turn_keys`` of conversations whose first turns are those of the last one before them with a multiple of ``every`` as id.

    How many turns each takes over, up to ``most``, follows from a checksum of its id. A missing one gives none.
    """
    own = saved(turn_keys(conversations), "turn_keys")
    heads = own.filter(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("head_id"), F.slice("turns", 1, most).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    joined = own.join(heads, F.col("conv_id") - F.col("conv_id") % every == F.col("head_id"), "left")
    head = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), taken)
    return joined.select("conv_id", F.concat(head, F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


def _added_up(open_nodes: DataFrame) -> DataFrame:
    """The open runs of all tasks, with what lies in open runs below them."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches]).sort_values("depth", ascending=False)
        nodes = {r["node_id"]: r for r in rows.to_dict("records")}
        for r in nodes.values():  # the deepest first
            r["n_leaves"] = r["n_leaves"] or 1
            r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
            if upper := nodes.get(r["parent_id"]):
                r["parent_conv_id"] = upper["conv_id"]
                for name, more in (("n_children", 1), ("n_leaves", r["n_leaves"]), ("saved_tokens", r["saved_tokens"])):
                    upper[name] += more
        yield pd.DataFrame([*nodes.values()], columns=rows.columns).astype({"parent_conv_id": "Int64"})

    sums = open_nodes.groupBy("node_id", "parent_id", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    return sums.withColumn("parent_conv_id", F.lit(None).cast("long")).select(
        [c for c in open_nodes.columns if c != "open"]).coalesce(1).mapInPandas(of, open_nodes.drop("open").schema)


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``(conv_id, turns)`` as its nodes, and the node at which each conversation ends: ``(conv_id, node_id)``.

    Nodes have ``node_id``, ``depth``, ``conv_id`` (the least of those that begin with their turns), ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: code points of turns that need not be stored again
    below and at the node. A conversation without turns ends at the root. Without conversations there are no nodes.
    """
    key = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    keys = saved(conversations.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes")), "conversation_keys")
    rows, turns = keys.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
    parts = max(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TREE_KEYS, turns // TREE_TURNS)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, first, last = RadixTree(), None, b""
        for batch in batches:
            for name, last, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "sizes"))):
                first = last if first is None else first
                tree.insert(last, sizes, name)
        if first is not None:
            found = [*tree.prefixes(first, last)]
            for at in range(0, len(found), 20_000):
                columns = zip(*found[at : at + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [c.split()[0] for c in NODES.split(",")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.bool_()]
    dealt = keys.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = saved(dealt.mapInArrow(of, NODES), "trie_parts")
    shared = saved(_added_up(nodes.filter("open")), "trie_shared")
    upper = shared.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("upper_conv_id"))
    closed = nodes.filter("not open").join(upper, "parent_id", "left").withColumn("parent_conv_id", F.coalesce("upper_conv_id", "parent_conv_id"))
    columns = ["node_id", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return closed.select(columns).unionByName(shared.select(columns)), keys.select("conv_id", digest(F.col("key")).alias("node_id"))


def hashed_members(ends: DataFrame) -> DataFrame:
    """``(node_id, ends_sha256)``: a digest of the ids that end at a node, in ascending order and comma-joined.

    The ids of a node pass its task one by one, however many they are.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for own, name in zip(batch.column("node_id").to_pylist(), batch.column("conv_id").to_pylist()):
                if own == node:
                    running.update(b",%d" % name)
                    continue
                if running:
                    done.append((node, running.hexdigest()))
                node, running = own, hashlib.sha256(b"%d" % name)
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["node_id", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node_id", "ends_sha256"])

    return ends.repartition("node_id").sortWithinPartitions("node_id", "conv_id").mapInArrow(of, "node_id binary, ends_sha256 string")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct starts of conversations that share their first turns in groups of a hundred, and what sharing them saves."""
    nodes, ends = prefix_trie(with_shared_starts(read_table(spark, folder, "conversations")))
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(hashed_members(ends), "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
