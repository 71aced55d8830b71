"""The trie of conversation prefixes: what a cache of shared beginnings would save.

Every distinct sequence of first turns is a node, from the textless root on. The
trie is built as a burst trie. Each trie head holds a container of suffixes, the
rests of the conversations below it; equal conversations are one suffix with a
number of members. A container of too many suffixes bursts: its head becomes a node
and each suffix goes on to the head of its next turn. The other containers are
sorted and swept into nodes, each within one task. What they sum up is then added to
the heads above them.

Turns are told apart by a digest of role and text, so no task gathers texts: a
conversation takes 40 bytes a turn where its turns meet. A first turn that a third of
all conversations share bursts like any other, and copies of a conversation are
counted before they meet.

Turns are ordered by ``turn`` (null first), then by role and text. A null role or
text counts as empty; a repeated row is a turn of its own. Other columns are ignored.
Without conversations there are no nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.operators.sizing import materialize_for_join
from tacfreq.storage import stored

# Most suffixes of a container that is swept.
CONTAINER_ROWS = 128

# Nodes that a task gathers before it hands them on.
NODES_HELD = 10_000

# Conversation ids are first listed in ranges of this many ids.
ID_RANGE = 10_000

ROOT = ""
NO_ENDS = sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
NODE_COLUMNS = [field.split()[0] for field in NODE.split(", ")]


def turn_positions(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``position``
    in the conversation, from 1, and empty texts for null ones."""
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", "turn", *text).withColumn("position", F.row_number().over(order)).drop("turn")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the digests of its turns in order (``ids``) and
    the words of each. ``conversations`` may name more, which have no turns."""
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))
    words = F.regexp_count("text", F.lit(WORD))
    told = turn_positions(turns).select("conv_id", F.struct("position", digest.alias("id"), words.alias("words")).alias("t"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = told.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))  # leaves nulls out
    return found.select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words"))


def id_digests(members: DataFrame) -> DataFrame:
    """Per ``path`` the SHA-256 of its conversation ids, ascending and joined by
    commas. Ids are listed range by range, and one task reads the lists of a path one
    after the other, so no path has too many members."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, sha256()
        for batch in batches:
            found = []
            for own, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if own == path:
                    digest.update(b",")
                else:
                    found += [(path, digest.hexdigest())] if path is not None else []
                    path, digest = own, sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"path": p, "ends": d} for p, d in found], result)
        if path is not None:
            yield pa.RecordBatch.from_pylist([{"path": path, "ends": digest.hexdigest()}], result)

    result = pa.schema([("path", pa.string()), ("ends", pa.string())])
    ranges = members.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    lists = ranges.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return lists.repartition("path").sortWithinPartitions("path", "range").mapInArrow(run, "path string, ends string")


def suffixes(members: DataFrame) -> DataFrame:
    """The different conversations, each with its number of members, the least of
    them and the digest of all, in one container under the root."""
    members = stored(members.withColumn("path", F.md5(F.array_join("ids", "").cast("binary"))), "conversations")
    once = members.groupBy("path").agg(
        F.any_value("ids").alias("ids"), F.any_value("words").alias("words"),
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
    )
    return once.join(id_digests(members), "path").select(
        "ids", "words", "n", "least", "ends", F.lit(ROOT).alias("head"), F.lit(0).alias("depth"),
        F.lit(None).cast("long").alias("above"), F.array().cast("array<string>").alias("heads"),
    )


def burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Burst containers until none has over ``limit`` suffixes: the suffixes under
    their last heads, and the heads that have burst (None without any). ``heads`` are
    the burst heads above, ``above`` the least conversation of the nearest."""
    calm, heads, rows = [], [], stored(rows, "suffixes")
    while True:
        ended = F.size("ids") == F.col("depth")
        same = [F.any_value(name).alias(name) for name in ("depth", "above", "heads")]
        sizes = rows.groupBy("head").agg(
            F.count(F.lit(1)).alias("suffixes"), F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), *same,
            F.any_value(F.get("words", F.col("depth") - 1)).alias("words"), F.max(F.when(ended, F.col("ends"))).alias("ends"),
        )
        large = stored(sizes.where(F.col("suffixes") > limit), "burst-heads")
        if large.isEmpty():
            break
        heads.append(large)
        side = materialize_for_join(large.select("head", F.col("conv_id").alias("nearest")))
        known = rows.join(side, "head", "left")
        calm.append(known.where(F.col("nearest").isNull()).select(*rows.columns))
        following = {
            "heads": F.concat("heads", F.array("head")), "above": F.col("nearest"), "depth": F.col("depth") + 1,
            "head": F.md5(F.concat("head", F.get("ids", F.col("depth"))).cast("binary")),
        }
        rows = stored(known.where(F.col("nearest").isNotNull() & ~ended).withColumns(following).select(*rows.columns), "suffixes")
    return reduce(DataFrame.unionByName, [*calm, rows]), reduce(DataFrame.unionByName, heads) if heads else None


@dataclass(slots=True)
class Node:
    """A node while its container is swept; sums cover what has been closed."""

    depth: int
    parent: Node | None
    words: int
    above: int | None = None
    heads: list[str] | None = None
    least: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS

    def count(self, n: int, least: int) -> None:
        self.n_convs += n
        self.least = least if self.least is None else min(self.least, least)

    def close(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words
        if self.parent:
            self.parent.count(self.n_convs, self.least)
            self.parent.n_children += 1
            self.parent.n_leaves += self.n_leaves
            self.parent.saved += self.saved


def swept(suffixes: Iterable[dict]) -> list[Node]:
    """The nodes of one container, whose suffixes come sorted: each shares its
    first nodes with the one before."""
    nodes: list[Node] = []
    path: list[Node] = []
    ids: list[str] = []
    for row in suffixes:
        top = row["depth"]
        if not nodes:
            nodes.append(Node(top, None, row["words"][top - 1] if top else 0, row["above"], row["heads"]))
            path, ids = [nodes[0]], row["ids"][:top]
        shared = top
        while shared < min(len(ids), len(row["ids"])) and ids[shared] == row["ids"][shared]:
            shared += 1
        ids = row["ids"]
        while len(path) > shared - top + 1:
            path.pop().close()
        for depth in range(shared + 1, len(ids) + 1):
            path.append(Node(depth, path[-1], row["words"][depth - 1]))
            nodes.append(path[-1])
        path[-1].count(row["n"], row["least"])
        path[-1].ends = row["ends"]
    while path:
        path.pop().close()
    return nodes


def container_nodes(rows: DataFrame) -> DataFrame:
    """The nodes of all containers; ``heads`` is null but at their tops."""
    names = [*NODE_COLUMNS, "heads"]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.string())]

    def batch_of(nodes: list[Node]) -> pa.RecordBatch:
        found = [
            (n.least, n.depth, n.parent.least if n.parent else n.above, n.n_convs, n.n_children, n.n_leaves, n.saved, n.ends, n.heads)
            for n in nodes
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[Node] = []
        for _, container in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("head")):
            nodes += swept(container)
            if len(nodes) > NODES_HELD:
                yield batch_of(nodes)
                nodes = []
        if nodes:
            yield batch_of(nodes)

    return rows.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(run, f"{NODE}, heads array<string>")


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst heads, which add up what lies below them."""
    own = ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_tokens")

    def below(nodes: DataFrame, heads: Column, leaves: Column, saved: Column) -> DataFrame:
        nearest = F.try_element_at("heads", F.lit(-1))
        each = nodes.select(F.explode(heads).alias("head"), leaves.alias("n_leaves"), saved.alias("saved_tokens"), nearest.alias("nearest"))
        return each.withColumn("child", (F.col("head") == F.col("nearest")).cast("long"))

    parts = below(tops, F.col("heads"), F.col("n_leaves"), F.col("saved_tokens")).unionByName(
        below(heads, F.concat("heads", F.array("head")), F.lit(0).cast("long"), own)
    )
    sums = parts.groupBy("head").agg(*[F.sum(c).alias(name) for c, name in (("child", "n_children"), ("n_leaves",) * 2, ("saved_tokens",) * 2)])
    ends = F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")
    return heads.join(sums, "head").select(
        "conv_id", F.col("depth").cast("long"), F.col("above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", ends,
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = CONTAINER_ROWS) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``); ``conversations`` may name more conversations, which have no turns.

    A node has its ``depth``, ``n_convs`` conversations that begin with it, the least
    of them as ``conv_id`` and that of its parent, ``n_children``, the childless nodes
    below (``n_leaves``), the words that a cache of it and all below would save
    (``saved_tokens``) and a digest of the conversations that end there.
    """
    rows, heads = burst(suffixes(sequences(turns, conversations)), limit)
    nodes = stored(container_nodes(rows), "container-nodes")
    found = nodes.select(*NODE_COLUMNS)
    return found if heads is None else found.unionByName(head_nodes(heads, nodes.where(F.col("heads").isNotNull())))
