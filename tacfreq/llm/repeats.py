"""Removal of passages that an earlier document has, by sorted suffixes.

The suffixes of all texts are compared on their first ``WIDTH`` bytes. They are
sorted column by column, as for a Burrows-Wheeler transform of many texts: each
round puts one more symbol in front of every suffix, the symbols in their
present order being the transform, a stable sort by symbol the new order, and
suffixes that still agree so far share a common prefix that grows by one. After
``WIDTH`` rounds, suffixes of one class begin with the same string.

No suffix of a text that occurs once needs sorting, and no task could hold them
all. The least hash among the ``ANCHOR``-byte strings of a suffix's first
``WIDTH`` bytes, its anchor, is the same wherever the string occurs. So suffixes
are dealt out by anchor, and those whose anchor occurs in one document only are
left aside. Neighbouring suffixes with one anchor travel as one segment, and
equal segments once per task. A frequent phrase in ever different surroundings is
an anchor of too many segments for one task; its suffixes travel singly, dealt
out by their own first ``WIDTH`` bytes. Documents are then read again and look up, segment
by segment, the least document that has each string.

A null text counts as empty. A row without ``doc_id`` keeps its text and removes
nothing from others; rows that share an id remove nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacfreq.llm import shards
from tacfreq.llm.texts import CACHED_PLACES, byte_chunks, mixed, span_hashes, window_hashes

WIDTH = 50
ANCHOR = 16
SEGMENT_SUFFIXES = 64
# Segments of one anchor that may meet in one task, counted to within a factor of two.
ANCHOR_SEGMENTS = 100_000
# Segments that a task remembers to have sent, at least.
REMEMBERED_SEGMENTS = 1_000_000
COUNTED = np.dtype([("anchor", np.uint32), ("segments", np.uint32)])


def sort_suffixes(data: np.ndarray, starts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` from ``starts`` by their first ``width``
    bytes: their order, and a class number for each place in it."""
    place, classes = starts.astype(np.int64), np.zeros(len(starts), np.int32)
    differs = np.zeros(len(starts), bool)
    for column in range(width - 1, -1, -1):
        transform = data[column:].take(place)
        step = transform.argsort(kind="stable")
        place, symbols, before = place.take(step), transform.take(step), classes.take(step)
        np.not_equal(symbols[1:], symbols[:-1], out=differs[1:])
        differs[1:] |= before[1:] != before[:-1]
        np.cumsum(differs, out=classes)
    number = np.empty(len(data), np.int64)
    number[starts] = np.arange(len(starts))
    order = number[place]
    return order, classes


def least_of_next(values: np.ndarray, number: int) -> np.ndarray:
    """The least of the ``number`` values from each place on, by doubling."""
    out = np.empty(max(0, len(values) - number + 1), values.dtype)
    for first in range(0, len(out), CACHED_PLACES):
        least, size = values[first : first + CACHED_PLACES + number - 1], 1
        while 2 * size <= number:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < number:
            least = np.minimum(least[: size - number], least[number - size :])
        out[first : first + CACHED_PLACES] = least
    return out


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with one anchor: first suffix, number of
    suffixes, anchor and text of each. Suffixes shorter than ``WIDTH`` have none."""
    least = least_of_next(window_hashes(data, ANCHOR), WIDTH - ANCHOR + 1)
    if not len(least):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    begins = np.r_[True, least[1:] != least[:-1]]
    begins[bounds[:-1][bounds[:-1] < len(least)]] = True
    first = np.flatnonzero(begins)
    length = np.diff(np.r_[first, len(least)])
    pieces = -(-length // SEGMENT_SUFFIXES)  # periodic texts have endless runs
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + nth * SEGMENT_SUFFIXES
    length = np.minimum(np.repeat(length, pieces) - nth * SEGMENT_SUFFIXES, SEGMENT_SUFFIXES)
    text = np.searchsorted(bounds, first, "right") - 1
    length = np.minimum(length, bounds[text + 1] - WIDTH + 1 - first)
    whole = length > 0
    first, length, text = first[whole], length[whole], text[whole]
    return first, length, mixed(least[first]), text


def _short(anchors: np.ndarray) -> np.ndarray:
    """Enough of an anchor to tell it from the others of its shard; a mistake
    only has a segment sorted in vain."""
    return anchors.astype(np.uint32)


def _spans(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the spans, end to end."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)]


def _usable(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a part's rows, and whether there is one."""
    ids = part.column("doc_id")
    return ids.fill_null(0).to_numpy(False), ids.is_valid().to_numpy(False)


def _least_of_each(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Where the least document of each code stands, sorted by code."""
    order = np.lexsort((doc, code))
    return order[np.r_[True, code[order][1:] != code[order][:-1]][: len(order)]]


class Sent:
    """The segments that a task has sent, so that a passage in every document is
    sent once per task, and again only for a lesser document."""

    def __init__(self):
        self.code, self.doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def new(self, code: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which segments (different ones) are yet to be sent; they count as sent."""
        at = shards.positions(self.code, code)
        known = at >= 0
        new = ~known
        new[known] = doc[known] < self.doc[at[known]]
        if len(self.code) > REMEMBERED_SEGMENTS:  # forgetting only sends some again
            self.__init__()
        codes, docs = np.r_[self.code, code[new]], np.r_[self.doc, doc[new]]
        least = _least_of_each(codes, docs)
        self.code, self.doc = codes[least], docs[least]
        return new


class Repeats:
    """For each string of ``WIDTH`` bytes that several documents have, the least
    of them; kept as sorted arrays in a shared folder."""

    def __init__(self, docs: DataFrame, anchor_segments: int = ANCHOR_SEGMENTS):
        spark = docs.sparkSession
        self.number = number = shards.shard_number(spark)
        self.folder = folder = shards.mounted_folder(spark, "repeats")
        docs = docs.select("doc_id", "text")

        def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, data, bounds in byte_chunks(batches):
                _, valid = _usable(part)
                _, _, anchor, text = segments(data, bounds)
                anchor, text = anchor[valid[text]], text[valid[text]]
                order = np.argsort(anchor, kind="stable")
                anchor, text = anchor[order], text[order]
                first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)])
                last = np.r_[first[1:], len(anchor)][: len(first)] - 1
                found = np.r_[anchor[first], anchor[first][text[first] != text[last]]]  # twice if in two texts
                once = shards.pack(shards.shard_of(found, number), number, {"anchors": _short(found)})
                yield once.append_column("many", pa.array([b""] * len(once), pa.binary()))
                often = last - first > 1
                counted = np.empty(int(often.sum()), COUNTED)
                counted["anchor"], counted["segments"] = _short(anchor[first][often]), (last - first)[often]
                many = shards.pack(shards.shard_of(anchor[first][often], number), number, {"many": counted})
                yield pa.RecordBatch.from_arrays([many.column(0), pa.array([b""] * len(many), pa.binary()), many.column(1)], ["shard", "anchors", "many"])

        def repeated(shard: int, table: pa.Table) -> tuple:
            found, counts = np.unique(shards.unpack(table, "anchors", np.uint32), return_counts=True)
            shards.save(folder, "anchors", shard, found[counts > 1])
            many = shards.unpack(table, "many", COUNTED)
            segments = counts.copy()
            np.add.at(segments, np.searchsorted(found, many["anchor"]), many["segments"])
            if (segments > anchor_segments).any():
                shards.save(folder, "hot-anchors", shard, found[segments > anchor_segments])
            return shard, int((counts > 1).sum())

        def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sent = Sent()
            for part, data, bounds in byte_chunks(batches):
                ids, valid = _usable(part)
                first, length, code, key, text = self.candidates(data, bounds, valid)
                doc = ids[text].astype(np.int64)
                order = _least_of_each(code, doc)
                order = order[sent.new(code[order], doc[order])]
                shard = shards.shard_of(key[order], number)
                order = order[np.argsort(shard, kind="stable")]
                rows = shards.pack(
                    shards.shard_of(key[order], number), number, {"lengths": length[order].astype(np.uint8), "docs": doc[order].astype(np.int64)}
                )
                sizes = length[order] + WIDTH - 1
                ends = np.cumsum(sizes)
                blocks = range(0, len(order) + 1, CACHED_PLACES)
                flat = np.concatenate([_spans(data, first[order[n : n + CACHED_PLACES]], sizes[n : n + CACHED_PLACES]) for n in blocks])
                upto = np.r_[0, ends][np.cumsum([0, *(len(x) for x in rows.column("lengths").to_pylist())])]
                whole = pa.array([flat[a:b].tobytes() for a, b in zip(upto, upto[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, whole], ["shard", "lengths", "docs", "texts"])

        def least(shard: int, table: pa.Table) -> tuple:
            data = shards.unpack(table, "texts", np.uint8)
            length, doc = shards.unpack(table, "lengths", np.uint8).astype(np.int64), shards.unpack(table, "docs", np.int64)
            after = np.cumsum(length + WIDTH - 1)
            first = after - length - WIDTH + 1
            code = span_hashes(data, first, after)
            order = _least_of_each(code, doc)
            code, first, length, doc = code[order], first[order], length[order], doc[order]
            ends = np.cumsum(length)
            starts = np.arange(ends[-1]) + np.repeat(first - ends + length, length)
            owner = np.repeat(np.arange(len(code)), length)
            order, classes = sort_suffixes(data, starts)
            heads = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])
            lowest = np.empty(len(starts), np.int64)
            lowest[order] = np.repeat(np.minimum.reduceat(doc[owner[order]], heads), np.diff(np.r_[heads, len(starts)]))
            run = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (lowest[1:] != lowest[:-1])])
            shards.save(folder, "codes", shard, code[owner[run]])
            shards.save(folder, "offsets", shard, (run - (ends - length)[owner[run]]).astype(np.uint8))
            shards.save(folder, "counts", shard, np.diff(np.r_[run, len(starts)]).astype(np.uint8))
            shards.save(folder, "least", shard, lowest[run])
            return shard, len(run)

        shards.merged(docs.mapInArrow(anchors, "shard int, anchors binary, many binary"), repeated, "shard long, n long").collect()
        packed = docs.mapInArrow(texts, "shard int, lengths binary, docs binary, texts binary")
        shards.merged(packed, least, "shard long, n long").collect()

    def candidates(self, data: np.ndarray, bounds: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
        """The segments whose anchor several documents have: first suffix,
        number of suffixes, hash, what they are dealt out by, and text. Those
        of a hot anchor are cut into single suffixes."""
        first, length, anchor, text = segments(data, bounds)
        known, hot = np.zeros(len(anchor), bool), np.zeros(len(anchor), bool)
        for shard, at in shards.by_shard(anchor, self.number):
            known[at] = shards.positions(shards.load(self.folder, "anchors", shard), _short(anchor[at])) >= 0
            hot[at] = shards.positions(shards.load(self.folder, "hot-anchors", shard), _short(anchor[at])) >= 0
        known &= valid[text]
        first, length, anchor, text, hot = (x[known] for x in (first, length, anchor, text, hot))
        if hot.any():
            pieces = np.where(hot, length, 1)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, length, anchor, text, hot = (np.repeat(x, pieces) for x in (first, np.where(hot, 1, length), anchor, text, hot))
            first = first + nth
        code = span_hashes(data, first, first + length + WIDTH - 1)
        return first, length, code, np.where(hot, code, anchor), text

    def removed(self, part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which bytes of the texts an earlier document has."""
        ids, valid = _usable(part)
        first, length, code, key, text = self.candidates(data, bounds, valid)
        edges = np.zeros(len(data) + 1, np.int32)
        for shard, at in shards.by_shard(key, self.number):
            stored = {name: shards.load(self.folder, name, shard) for name in ("codes", "offsets", "counts", "least")}
            low = np.searchsorted(stored["codes"], code[at])
            runs = np.searchsorted(stored["codes"], code[at], "right") - low
            each = np.repeat(at, runs)
            entry = np.arange(len(each)) + np.repeat(low - np.cumsum(runs) + runs, runs)
            gone = stored["least"][entry] < ids[text[each]]
            start = first[each[gone]] + stored["offsets"][entry[gone]]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + stored["counts"][entry[gone]] + np.int64(WIDTH - 1), -1)
        return np.cumsum(edges[:-1]) > 0


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What removal does to each document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` of the remaining bytes."""
    repeats = Repeats(docs)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in byte_chunks(batches):
            gone = repeats.removed(part, data, bounds)
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                own = gone[a:b]
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(b > a and own[0])
                rows.append((int(b - a), int(own.sum()), spans, sha256(data[a:b][~own].tobytes()).hexdigest()))
            columns = [part.column("doc_id"), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with repeated passages cut from ``text`` and
    ``n_chars``, if there is one, set to what is left. A character of which
    only a part would go stays whole."""
    repeats = Repeats(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in byte_chunks(batches):
            gone = repeats.removed(part, data, bounds)
            heads = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
            if len(heads):
                gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.r_[heads, len(data)]))
            left = [data[a:b][~gone[a:b]].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
            known = part.column("text").is_valid().to_pylist()
            columns = dict(zip(part.schema.names, part.columns))
            columns["text"] = pa.array([t if k else None for t, k in zip(left, known)], part.schema.field("text").type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) if k else None for t, k in zip(left, known)], part.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(cut, docs.schema)
