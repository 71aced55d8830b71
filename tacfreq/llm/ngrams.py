"""Perplexity under an interpolated modified Kneser-Ney word-pair model.

Spark counts words and pairs of neighbouring words over all training texts. The
counts are stored as sorted hash arrays in the shared folder, which the workers
map into memory to score texts. Every text is its words and one end mark, which
also stands before the first word.

    P(w | v) = max(c(vw) - D, 0) / c(v) + g(v) * P(w)

The discount D depends on whether the pair was seen once, twice or more often,
g(v) hands out what the discounts took, and P(w) says in the same way in how
many pairs w comes second, with a share for words never seen.

A null text counts as empty: an end mark alone. Without any training text every
word is equally unknown and scores log10 of 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tacfreq.llm import shards
from tacfreq.llm.texts import LOWER, byte_chunks, span_hashes, word_spans

END = np.uint64(0)

# A pair is one 64-bit key: two word numbers below this. Where there are more words,
# pairs are counted in one pass for each two blocks of so many words.
BLOCK_WORDS = 1 << 32


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, A-Z lower-cased, each text followed by an
    end mark, and where each text begins."""
    data = LOWER[data]
    first, after, counts = word_spans(data, bounds)
    ends = np.cumsum(counts)
    return np.insert(span_hashes(data, first, after), ends, END), np.r_[0, ends[:-1]] + np.arange(len(counts))


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many keys were
    seen once to four times."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 1, 1.5])
    share = ones / (ones + 2 * twos)
    found = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.array([0, *np.clip(found, 0.05, [1, 2, 3])])


class WordPairModel:
    """A model learned from the ``text`` of all rows of ``docs``."""

    def __init__(self, docs: DataFrame, block_words: int = BLOCK_WORDS):
        spark = docs.sparkSession
        self.number = number = shards.shard_number(spark)
        self.folder = folder = shards.mounted_folder(spark, "word-pairs")
        docs = docs.select("text")

        def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from shards.counted((tokens(data, bounds)[0] for _, data, bounds in byte_chunks(batches)), number)

        def keep_words(shard: int, table: pa.Table) -> tuple:
            keys, counts = shards.received(table)
            shards.save(folder, "words", shard, keys)
            shards.save(folder, "word-counts", shard, counts)
            return shard, len(keys), int(counts.sum())

        found = shards.merged(docs.mapInArrow(words, shards.SENT), keep_words, "shard long, words long, total long").collect()
        sizes = np.zeros(number + 1, np.int64)
        for row in found:
            sizes[row["shard"] + 1] = row["words"]
        self.before = np.cumsum(sizes)  # words of the shards before each
        self.vocabulary, self.total = int(self.before[-1]), sum(row["total"] for row in found)
        self.block_words = block_words
        blocks = -(-self.vocabulary // block_words)
        self.blocks = list(product(range(blocks), repeat=2))

        stats = "shard long, ones long, twos long, threes long, fours long"
        found = [row for block in self.blocks for row in self._count_pairs(docs, block, stats)]
        self.pair_discounts = discounts(*(sum(row[n] for row in found) for n in range(1, 5)))

        def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """How many pairs each word begins, by what they were seen, and how
            many it ends: as keys of word and kind, counted."""
            for batch in batches:
                held = []
                for shard, block in product(batch.column(0).to_pylist(), self.blocks):
                    keys, counts = (shards.load(folder, name, shard) for name in self.files(block))
                    kind = np.minimum(counts, 3).astype(np.uint64)
                    left, right = (np.uint64(b * block_words) + k for b, k in zip(block, (keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF))))
                    held += [shards.combined(left * np.uint64(4) + kind), shards.combined(right * np.uint64(4))]
                if held:
                    keys, counts = shards.combined(*map(np.concatenate, zip(*held)))
                    home = np.searchsorted(self.before, (keys >> np.uint64(2)).astype(np.int64), "right") - 1
                    yield shards.pack(home, number, {"keys": keys, "counts": counts.astype(np.uint32)})

        def keep_neighbours(shard: int, table: pa.Table) -> tuple:
            keys, counts = shards.combined(shards.unpack(table, "keys", np.uint64), shards.unpack(table, "counts", np.uint32).astype(np.int64))
            kinds = np.zeros((int(self.before[shard + 1] - self.before[shard]), 4), np.int64)
            kinds.ravel()[keys.astype(np.int64) - 4 * self.before[shard]] = counts
            shards.save(folder, "neighbours", shard, kinds.astype(np.uint32) if kinds.max() < 1 << 32 else kinds)
            ends = kinds[:, 0]
            return (shard, *(int((ends == n).sum()) for n in range(1, 5)), int(ends.sum()), int((ends > 2).sum()))

        per_task = max(1, number // 4)
        stored = spark.range(0, number, 1, per_task).selectExpr("id")
        found = shards.merged(
            stored.mapInArrow(neighbours, "shard int, keys binary, counts binary"), keep_neighbours, stats + ", pairs long, many long"
        ).collect()
        ones, twos, threes, fours, self.pairs, many = (sum(row[n] for row in found) for n in range(1, 7))
        self.word_discounts = discounts(ones, twos, threes, fours)
        self.unseen = float(self.word_discounts[1:] @ [ones, twos, many] / self.pairs) if self.pairs else 1.0

    def _count_pairs(self, docs: DataFrame, block: tuple[int, int], stats: str) -> list[Row]:
        """Store the counts of the pairs of a block, and tell how many pairs of
        each shard were seen once to four times."""
        number, folder, files = self.number, self.folder, self.files(block)

        def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def numbered() -> Iterator[np.ndarray]:
                for _, data, bounds in byte_chunks(batches):
                    found, which = np.unique(tokens(data, bounds)[0], return_inverse=True)
                    words = self.words(found)[0]
                    end = words[np.searchsorted(found, END)]
                    yield self.pairs_of(block, np.r_[end, words[which[:-1]]], words[which])[1]

            yield from shards.counted(numbered(), number)

        def keep(shard: int, table: pa.Table) -> tuple:
            keys, counts = shards.received(table)
            shards.save(folder, files[0], shard, keys)
            shards.save(folder, files[1], shard, counts.astype(np.uint32) if counts.max(initial=0) < 1 << 32 else counts)
            return (shard, *(int((counts == n).sum()) for n in range(1, 5)))

        return shards.merged(docs.mapInArrow(pairs, shards.SENT), keep, stats).collect()

    def files(self, block: tuple[int, int]) -> tuple[str, str]:
        """The names of the files with a block's pairs and their counts."""
        return "pairs-{}-{}".format(*block), "pair-counts-{}-{}".format(*block)

    def pairs_of(self, block: tuple[int, int], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of word numbers lie in a block, and their keys there."""
        if len(self.blocks) == 1:
            own = np.arange(len(left))
        else:
            own = np.flatnonzero((left // self.block_words == block[0]) & (right // self.block_words == block[1]))
            left, right = left[own] % self.block_words, right[own] % self.block_words
        return own, left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each word (-1 if unknown), its count, and its
        neighbours (see ``neighbours``), where these are stored already."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        kinds = np.zeros((len(hashes), 4), np.int64)
        for shard, at in shards.by_shard(hashes, self.number):
            place = shards.positions(shards.load(self.folder, "words", shard), hashes[at])
            at, place = at[place >= 0], place[place >= 0]
            if len(at):
                number[at] = place + self.before[shard]
                count[at] = shards.load(self.folder, "word-counts", shard)[place]
                stored = shards.load(self.folder, "neighbours", shard)
                kinds[at] = stored[place] if len(stored) else 0
        return number, count, kinds

    def pair_counts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How often each pair of known words was seen."""
        out = np.zeros(len(left), np.int64)
        for block in self.blocks:
            own, keys = self.pairs_of(block, left, right)
            keys, which = np.unique(keys, return_inverse=True)
            seen, files = np.zeros(len(keys), np.int64), self.files(block)
            for shard, at in shards.by_shard(keys, self.number):
                place = shards.positions(shards.load(self.folder, files[0], shard), keys[at])
                at, place = at[place >= 0], place[place >= 0]
                if len(at):
                    seen[at] = shards.load(self.folder, files[1], shard)[place]
            out[own] = seen[which]
        return out

    def log_probabilities(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For tokens in a row, the first of them after an end mark: log10 of
        the probability of each, its count, and log10 of its add-one smoothed
        share of all tokens."""
        found, which = np.unique(np.r_[END, hashes], return_inverse=True)
        number, count, kinds = self.words(found)
        ends = kinds[:, 0]
        alone = (ends - self.word_discounts[np.minimum(ends, 3)]) / max(1, self.pairs) + self.unseen / (self.vocabulary + 1)
        left, right = which[:-1], which[1:]
        seen = np.zeros(len(hashes), np.int64)
        both = np.flatnonzero((number[left] >= 0) & (number[right] >= 0))
        seen[both] = self.pair_counts(number[left[both]], number[right[both]])
        rest = np.where(count > 0, kinds[:, 1:] @ self.pair_discounts[1:] / np.maximum(1, count), 1.0)
        direct = (seen - self.pair_discounts[np.minimum(seen, 3)]) / np.maximum(1, count[left])
        base = np.log10((count + 1) / (self.total + self.vocabulary + 1))
        return np.log10(direct + rest[left] * alone[right]), count[right], base[right]


def scored(docs: DataFrame, model: WordPairModel) -> DataFrame:
    """``doc_id`` of every document with ``n_tokens``, ``n_known`` (tokens seen
    in training), ``base_score`` (log10 of the text's probability under
    add-one smoothed word counts) and ``score`` (under the model)."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in byte_chunks(batches):
            hashes, starts = tokens(data, bounds)
            value, count, base = model.log_probabilities(hashes)
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, value)]
            sizes = np.diff(np.r_[starts, len(hashes)])
            columns = [part.column("doc_id"), *(pa.array(x) for x in (sizes, *sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
