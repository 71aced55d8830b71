"""Near-duplicate vectors by Euclidean p-stable hashing.

A vector of length one is projected on random directions; each projection,
shifted and cut into cells of ``CELL``, gives a number, and ``PROJECTIONS`` of
them name a bucket. Vectors that are close share the bucket in one of
``TABLES`` such tables with high probability: at cosine 0.98 in more than 98 of
100 cases, and more often the closer they are.

Buckets first compare short codes of their vectors, eight bytes each, which can
tell that two vectors are too far apart. Only the vectors that may have a partner
in a bucket are then sent there whole and compared exactly, so no link is wrong.

Equal vectors of a label are one node, so a thousand copies count once. A vector
that is null, empty or zero, or that has null or non-finite components, links
with nothing, and so does one without a label. Vectors of different lengths are
never alike. Repeated rows are copies of each other and link. An empty table gives an
empty result, and columns other than those named are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacfreq.llm.texts import mixed
from tacfreq.llm.tiles import compared, merge, tiled
from tacfreq.operators.components import connected_components
from tacfreq.storage import stored

LEAST_COSINE = 0.98
TABLES = 16
PROJECTIONS = 10
CELL = 1.2
SEED = 7
CODE_SIZE = 8
CODE_STEPS = 127


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length one."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS) -> np.ndarray:
    """One 32-bit bucket number per vector and table."""
    random = np.random.default_rng([SEED, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    cells = np.floor((unit_rows(vectors) @ directions + random.uniform(0, CELL, tables * projections)) / CELL)
    keys = np.full((len(vectors), tables), vectors.shape[1], np.uint64)
    for cell in np.moveaxis(cells.astype(np.int64).view(np.uint64).reshape(len(vectors), tables, projections), 2, 0):
        keys = mixed(keys + cell)
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(False).reshape(-1, size)


def short_codes(vectors: np.ndarray) -> np.ndarray:
    """Each vector, scaled to length one, seen along ``CODE_SIZE`` directions at right
    angles, in whole steps of a byte each. No two vectors are closer than they look
    here, but for the rounding."""
    directions = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], CODE_SIZE))
    seen = unit_rows(vectors) @ np.linalg.qr(directions)[0]
    codes = np.zeros((len(vectors), CODE_SIZE), np.int8)
    codes[:, : seen.shape[1]] = np.rint(seen * CODE_STEPS)
    return codes.view(np.int64).ravel()


def marks(embedding: Column) -> Column:
    """The bucket numbers (``keys``) and the short code (``code``) of a column of
    usable vectors, as a struct."""

    @F.arrow_udf("keys array<int>, code long")
    def found(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy(False)
        keys, codes = np.zeros((len(vectors), TABLES), np.int32), np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            matrix = _matrix(vectors.take(pa.array(own)), int(size))
            keys[own], codes[own] = bucket_keys(matrix), short_codes(matrix)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), TABLES).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(codes)], ["keys", "code"])

    return found(embedding)


def usable(embedding: Column) -> Column:
    """Whether a vector can be compared at all."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _to_compare(side: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a tile that are near and that this tile is to compare."""
    a, b = np.nonzero(np.triu(near, 1))
    met = (side[a] != side[b]) | (side[a] == 0)
    return a[met], b[met]


def candidates(table: pa.Table, least: float = LEAST_COSINE) -> Iterator[pa.RecordBatch]:
    """The rows whose short code is near that of another row of their tile."""
    table = table.combine_chunks()
    tile, side = table.column("tile").to_numpy(), table.column("side").to_numpy()
    codes = table.column("code").to_numpy().copy().view(np.int8).reshape(-1, CODE_SIZE).astype(np.float32)
    lengths = (codes * codes).sum(axis=1)
    # Rounding moves each of the differences by one step at most.
    reach = (CODE_STEPS * np.sqrt(2 - 2 * least) + np.sqrt(CODE_SIZE)) ** 2 + 1
    cuts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
    chosen = np.zeros(len(tile), bool)
    for n in np.flatnonzero(np.diff(cuts) > 1):
        own = slice(cuts[n], cuts[n + 1])
        apart = lengths[own, None] + lengths[own] - 2 * (codes[own] @ codes[own].T)
        for rows in _to_compare(side[own], apart <= reach):
            chosen[rows + cuts[n]] = True
    yield from table.filter(pa.array(chosen)).drop_columns("code").to_batches()


def links(table: pa.Table, least: float = LEAST_COSINE) -> Iterator[pa.RecordBatch]:
    """What the vectors of each tile link to: for each linked vector how many
    others (``n``, copies counted) it found here first, and one link (``dst``)
    that, with those of the others, joins the same vectors as all pairs do."""
    table = table.combine_chunks()
    node, copies, tile, side, number = (table.column(c).to_numpy() for c in ("node", "copies", "tile", "side", "number"))
    sizes = table.column("embedding").combine_chunks().value_lengths().to_numpy()
    starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    root, found = np.arange(len(node)), np.zeros(len(node), np.int64)
    for first, after in zip(starts, [*starts[1:], len(node)]):
        if after - first < 2 or len(set(sizes[first:after])) > 1:
            continue
        part = table.slice(first, after - first)
        vectors = unit_rows(_matrix(part.column("embedding").combine_chunks(), int(sizes[first])))
        a, b = _to_compare(side[first:after], vectors @ vectors.T >= least)
        if not len(a):
            continue
        keys = _matrix(part.column("keys").combine_chunks(), TABLES)
        earlier = np.arange(TABLES) < number[first]
        new = ~((keys[a] == keys[b]) & earlier).any(axis=1)  # else an earlier table has the pair
        a, b = a[new] + first, b[new] + first
        np.add.at(found, a, copies[b])
        np.add.at(found, b, copies[a])
        merge(root, a, b)
    linked = np.flatnonzero(found)
    columns = [pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(found[linked])]
    yield pa.RecordBatch.from_arrays(columns, ["src", "dst", "n"])


def near_duplicates(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of
    ``rows`` (``vec_id`` a long, ``embedding``, ``label``): the other rows it is
    linked to, the least id that links lead to, and whether that is its own."""
    usable_row = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two hashes stand for a label and vector, so that vectors are not sent to be matched.
    alike = ["hash", "hash2"]
    hashes = [F.xxhash64(F.lit(n), "label", "embedding").alias(name) for n, name in enumerate(alike)]
    nodes = rows.where(usable_row).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = nodes.select("node", "copies", "label", "embedding", *hashes, marks(F.col("embedding")).alias("marks"))
    nodes = stored(nodes.select("*", "marks.*").drop("marks"), "vector-nodes")
    dealt = nodes.select("hash", "code", "label", F.posexplode("keys").alias("number", "key")).select(
        "hash", "code", "number", F.xxhash64("label", "number", "key").alias("bucket")
    )
    near = compared(tiled(dealt, "hash"), candidates, "hash long, number int, tile long, side int")
    near = near.join(nodes.select("hash", "node", "copies", "embedding", "keys"), "hash").drop("hash")
    found = stored(compared(near, links, "src long, dst long, n long"), "vector-links")
    groups = connected_components(found.select("src", "dst"))
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n"))
    classes = nodes.select("node", "copies", *alike).join(counts, "node", "left").join(groups, "node", "left")
    classes = stored(
        classes.select(
            *alike,
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-classes",
    )
    component = F.coalesce("component_id", "vec_id")
    known = [F.when(usable_row, value).alias(name) for value, name in zip(hashes, alike)]
    return rows.select("vec_id", *known).join(classes, alike, "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
