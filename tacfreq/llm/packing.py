"""Best-fit packing of tokenized documents into sequences of a fixed length.

Bulk-synchronous best fit: lengths and free gaps are kept sorted by size. In
each step the longest unplaced length looks up its successor, the smallest gap
that holds it; all documents of that length are matched to all gaps of that
size at once, conflicts being settled by rank; the gaps shrink, and the next
step begins. Documents of one length are interchangeable, and so are gaps of
one size, so a step works on counts: the sweep sees at most one entry per
length, however many documents there are. Spark then gives every document its
rank within its length, which tells its sequence and its place there. A piece that
fills a sequence has one of its own and needs no rank.

Equal rows get places of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.llm.texts import release_memory
from tacfreq.operators.sizing import materialize_for_join

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Documents of one length are ranked in groups of about this many, so that a length
# that many documents share is spread over tasks.
RANK_ROWS = 20_000

# Words whose ids a worker remembers.
REMEMBERED_WORDS = 700_000

MARKS = punctuation.encode()


def tokenizer_file(folder: str | None = None) -> str:
    """The path of the tokenizer in a tokenizer folder (by default the one
    that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, int]:
    """The letters that byte-level tokenizers write for bytes: printable ones
    for themselves, the others for 256 and up, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + n for n, byte in enumerate(others)}


@lru_cache(maxsize=2)
def word_encoder(path: str):
    """A function from a text's bytes to its ids (little-endian unsigned 32-bit
    integers). The tokenizer drops white space and never joins across it, so
    each word is encoded once and remembered."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    normal, split, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    shown = byte_letters()
    known: dict[bytes, bytes] = {}

    def parts(word: str) -> list[str]:
        """What the tokenizer hands to its model. A small-letter word in normal
        form is one part, which spares the general way."""
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            return [word.encode().decode("latin-1").translate(shown)]
        return [part for part, _ in split.pre_tokenize_str(normal.normalize_str(word))]

    def ids_of(word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        if core and len(core) < len(word) and core.decode()[-1].isalpha():  # marks never join a letter before them
            return b"".join(known.get(part) or ids_of(part) for part in (core, word[len(core) :]))
        ids = [token.id for part in parts(word.decode()) for token in model.tokenize(part)]
        found = known[word] = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(text: bytes) -> bytes:
        words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space splits
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = ids_of(word)
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(
    docs: DataFrame, path: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and cut what is longer than
    ``length``: one row per piece with ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if asked for, the ``ids``.

    Every document ends with ``end_id``, so a null or empty text gives one
    piece of one token.
    """
    path = path or tokenizer_file()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long", *["array<int>"] * keep_ids]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows, whose = [], []
                for n, text in enumerate(part.column("text")):
                    ids = encode((text.as_py() or "").encode()) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        whose.append(n)
                        rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, "<i4")))
                columns = list(zip(*rows))
                out = [part.column("doc_id").take(pa.array(whose)), pa.array(columns[0], pa.int32())]
                out += [pa.array(c, pa.int64()) for c in columns[1:4]]
                if keep_ids:
                    out.append(pa.array(columns[4], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(out, names)
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` documents of every length. Each entry of the
    result, (length, rank, sequence, per_sequence, offset), says where the
    documents of that length from that rank on go: ``per_sequence`` of them,
    end to end from ``offset``, in each sequence from ``sequence`` on."""
    gaps: list[tuple[int, int, int]] = []  # (size, first sequence, sequences), sorted
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                size, first, number = gaps.pop(at)
            else:
                size, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = size // length
            full, rest = min(number, left // each), 0
            plan.append((length, rank, first, each, capacity - size))
            if full < number and left > full * each:
                rest = left - full * each
            shrunk = [(size - each * length, first, full), (size - rest * length, first + full, 1 if rest else 0)]
            used = full + (1 if rest else 0)
            for gap in [*shrunk, (size, first + used, number - used)]:
                if gap[0] and gap[2]:
                    insort(gaps, gap)
            rank += full * each + rest
            left -= full * each + rest
    return plan


def packed(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` from 1 to ``capacity``)
    a ``sequence_id`` and its ``offset`` there; ``order`` names the columns
    that tell rows of one length apart. The rows are read twice, so pass a
    table that is stored. Equal rows get places of their own."""
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    sizes.pop(capacity, None)
    plan = sorted(best_fit(sizes, capacity))
    lengths, ranks, firsts, each, offsets = (np.array(c, np.int64) for c in zip(*plan)) if plan else [np.zeros(0, np.int64)] * 5
    keys = (lengths << 48) + ranks

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(False), rank.to_numpy(False)
        at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
        sequence, nth = np.divmod(rank - ranks[at], each[at])
        return pa.StructArray.from_arrays(
            [pa.array(firsts[at] + sequence), pa.array(offsets[at] + nth * length)], ["sequence_id", "offset"]
        )

    groups = pieces.sparkSession.createDataFrame(
        [(length, -(-count // RANK_ROWS)) for length, count in sizes.items()], "length long, _groups long"
    )  # fewer than ``capacity`` rows
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("_group", F.pmod(F.xxhash64(*order), "_groups"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    placed = (
        grouped.withColumn("_within", within)
        .join(materialize_for_join(starts), ["length", "_group"])
        .withColumn("_place", place("length", F.col("_before") + F.col("_within") - 1))
        .select(*pieces.columns, "_place.*")
    )
    own = (-1 - F.monotonically_increasing_id()).alias("sequence_id")  # the others count from 0
    full = pieces.where(F.col("length") == capacity).select(*pieces.columns, own, F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)
