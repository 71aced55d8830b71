"""SimHash near-duplicate detection with bit-sliced comparison.

Fingerprints that differ in at most ``RADIUS`` of 64 bits agree in at least two
of six blocks of bits, so each is put into one bucket per pair of blocks. Larger
radii take more blocks, and so do larger tables: buckets then share three of
seven blocks, or four of eight, so that they stay small and still miss no pair. In a
bucket the bits lie in planes: bit 0 of all fingerprints, then bit 1, and so
on. XOR of a plane with itself, shifted, compares that bit of many pairs at
once; carry-save counters, themselves planes, add up the distances, and blocks
of pairs are abandoned as soon as all of them are out of reach.

Different texts with one fingerprint share a node, so a thousand copies count
once. Groups follow links over any number of steps. A null text counts as empty
and has fingerprint zero, as any text without a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacfreq.llm.tiles import compared, merge, tiled
from tacfreq.operators.components import connected_components
from tacfreq.storage import stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
LARGEST_RADIUS = 7
PLANES_PER_CHECK = 8

# Fingerprints that a bucket may hold on average before buckets are made narrower.
BUCKET_ROWS = 64


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's shingles: each bit is set if it is set in
    more than half of their hashes."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a (signed) 64-bit integer."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [simhash((t.as_py() or "").encode(), shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


def shared_blocks(radius: int, rows: int) -> int:
    """How many blocks of bits the members of a bucket share: two, or more where
    ``rows`` fingerprints would crowd the buckets."""
    if not 0 <= radius <= LARGEST_RADIUS:
        raise ValueError(f"radius must be from 0 to {LARGEST_RADIUS}, not {radius}")
    shared = 2
    while rows >> (64 * shared // (radius + shared)) > BUCKET_ROWS:
        shared += 1
    return shared


def bucket_columns(radius: int, shared: int) -> list[Column]:
    """A bucket of the column ``print`` for every ``shared`` of the blocks: as there
    are ``radius`` blocks more, no pair within the radius is missed."""
    number = radius + shared
    sizes = [64 // number + (n < 64 % number) for n in range(number)]
    firsts = accumulate(sizes, initial=0)
    blocks = [F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << size) - 1)) for first, size in zip(firsts, sizes)]
    return [F.xxhash64(F.lit(n), *chosen) for n, chosen in enumerate(combinations(blocks, shared))]


def near(prints: np.ndarray, shift: int, radius: int = RADIUS) -> np.ndarray:
    """Whether each fingerprint is within ``radius`` (at most 7) bits of the
    one ``shift`` places on."""
    count = len(prints) - shift
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T[:, :count] ^ bits.T[:, shift:], axis=1, bitorder="little")
    lanes = np.arange(planes.shape[1])  # blocks of eight pairs still in reach
    far = np.zeros(planes.shape[1], np.uint8)
    ones, twos, fours, over = (np.zeros(len(lanes), np.uint8) for _ in range(4))
    for first in range(0, 64, PLANES_PER_CHECK):
        for plane in planes[first : first + PLANES_PER_CHECK, lanes]:
            carry = ones & plane
            ones ^= plane
            carry, twos = twos & carry, twos ^ carry
            carry, fours = fours & carry, fours ^ carry
            over |= carry
        beyond, equal = over.copy(), ~over  # bitwise: counter > radius
        for digit, counter in zip((4, 2, 1), (fours, twos, ones)):
            if radius & digit:
                equal &= counter
            else:
                beyond |= equal & counter
                equal &= ~counter
        far[lanes] = beyond
        reach = beyond != 255
        if not reach.all():
            lanes, ones, twos, fours, over = (x[reach] for x in (lanes, ones, twos, fours, over))
        if not len(lanes):
            break
    return np.unpackbits(far, bitorder="little")[:count] == 0


def links(table: pa.Table, radius: int = RADIUS) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes of each tile as all its near pairs do,
    one per joined node at most."""
    node, prints, tile, side = (table.column(c).to_numpy() for c in ("node", "print", "tile", "side"))
    sizes = np.diff(np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True]))
    order = np.argsort(np.repeat(-sizes, sizes), kind="stable")  # largest tiles first
    node, prints, tile, side = node[order], prints[order], tile[order], side[order]
    size = np.repeat(sizes, sizes)[order]
    root = np.arange(len(node))
    for shift in range(1, int(size[0])):
        reach = int(np.searchsorted(-size, -shift))  # rows of tiles with more than ``shift`` rows
        same = (tile[:reach][: reach - shift] == tile[shift:reach]) if reach > shift else np.zeros(0, bool)
        if not same.any():
            continue
        a, b = side[: reach - shift], side[shift:reach]
        found = np.flatnonzero(same & ((a != b) | (a == 0)) & near(prints[:reach], shift, radius))
        merge(root, found, found + shift)
    joined = np.flatnonzero(root != np.arange(len(root)))
    yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], ["src", "dst"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    of every document of ``docs`` (``doc_id`` a long, ``text``): the least
    document id that links lead to. Without an id, a row joins no group: its
    ``component_id`` is that of its fingerprint, if any row with an id has it."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprint-nodes")

    buckets = bucket_columns(radius, shared_blocks(radius, nodes.count()))
    rows = nodes.select("node", "print", F.explode(F.array(*buckets)).alias("bucket"))
    edges = compared(tiled(rows, "node"), lambda table: links(table, radius), "src long, dst long")
    groups = connected_components(edges)
    classes = nodes.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(stored(classes, "fingerprint-classes"), "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a clean-up keeps: of each group of near
    duplicates the document with the least id. Rows without an id stay, and rows
    that share an id are one document: they stay or go together."""
    groups = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    copies = stored(groups, "near-duplicates")
    return docs.join(copies, "doc_id", "left_anti")
