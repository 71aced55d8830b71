"""Collocations: phrases whose words stand together far more often than apart.

Texts are split at punctuation and line ends into pieces, and these into words. Every
run of up to four words in a piece gets a fingerprint from prefix polynomials over
its words. Tasks combine their fingerprints before Spark adds them up, so a phrase in
every text is sent once per task. Only fingerprints seen often enough go on, and runs
of three or four words are counted only where all their word pairs are frequent: no
other run can be. What is frequent is then read off the texts: each task keeps a
pointer to one occurrence, checks the others against its words and counts what
differs apart, and Spark adds up the counts by the phrase itself. Two phrases with one
fingerprint therefore never share a count.

Languages are counted apart; a null one is ``und``. A null text has no words, a
repeated row counts again, other columns are ignored, and without texts there are no
phrases. The lists of frequent fingerprints lie in the folder of
``spark.checkpoint.dir``, which must be mounted where the tasks run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacfreq.llm import shards
from tacfreq.llm.texts import LOWER, byte_chunks, mixed, sequence_hashes, span_hashes, word_spans
from tacfreq.storage import stored

LONGEST = 4
LEAST_COUNT = 30
CHUNK_BYTES = 4 << 20

# Keys a task holds before it sends them on.
HELD_KEYS = 2_500_000

# Groups in which the phrases of a language are first ranked.
RANK_GROUPS = 256

# Bytes that end a piece, and those that separate words.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
APART = BREAK.copy()
APART[[*b" \t"]] = True


class Grams:
    """The runs of words in some texts, of which ``langs`` names the languages."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: list[str]):
        data = LOWER[data]
        first, after, counts = word_spans(data, bounds, APART)
        text = np.repeat(np.arange(len(langs)), counts)
        self.piece = np.cumsum(BREAK[data])[first] + text
        offsets = np.r_[0, np.cumsum(after - first)]
        letters = pa.py_buffer(np.ascontiguousarray(data[~APART[data]]))
        words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.word, self.words = words.indices.to_numpy(), words.dictionary
        lengths = np.diff(np.frombuffer(self.words.buffers()[1], np.int64)[: len(self.words) + 1]) if len(self.words) else np.zeros(0, int)
        ends = np.cumsum(lengths)
        spelled = np.frombuffer(self.words.buffers()[2] or b"", np.uint8)[: ends[-1] if len(ends) else 0]
        self.codes = span_hashes(spelled, ends - lengths, ends)[self.word]
        self.names, number = np.unique(np.array(langs, object).astype(str), return_inverse=True)
        marks = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.names]
        self.lang = number[text]
        self.mark = np.array(marks, np.uint64)[self.lang]

    def runs(self, length: int) -> np.ndarray:
        """Where a run of ``length`` words within one piece begins."""
        last = len(self.piece) - length + 1
        return np.flatnonzero(self.piece[: max(0, last)] == self.piece[length - 1 :])

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The fingerprints of runs, which differ by language too."""
        return mixed(sequence_hashes(self.codes, starts, starts + length) ^ self.mark[starts])

    def told_apart(self, starts: np.ndarray, keys: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Different runs: where each is first seen, and how often. Runs with one
        fingerprint are checked word by word against the first of them; those that
        differ come in a later turn."""
        while len(starts):
            _, pointer, which = np.unique(keys, return_index=True, return_inverse=True)
            shown = starts[pointer]
            alike = self.lang[starts] == self.lang[shown][which]
            for n in range(length):
                alike &= self.word[starts + n] == self.word[shown + n][which]
            yield shown, np.bincount(which[alike], minlength=len(shown))
            starts, keys = starts[~alike], keys[~alike]


def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[Grams]:
    for batch, data, bounds in byte_chunks(batches, limit=CHUNK_BYTES):
        yield Grams(data, bounds, batch.column("lang").to_pylist())


class FrequentRuns:
    """The fingerprints seen at least ``least`` times in ``docs`` (``lang``,
    ``text``), as sorted lists in the shared folder."""

    def __init__(self, docs: DataFrame, least: int):
        self.least, self.number = least, shards.shard_number(docs.sparkSession)
        self.folder = shards.mounted_folder(docs.sparkSession, "phrases")
        self._count(docs, "short", lambda found: [found.fingerprints(found.runs(n), n) for n in (1, 2)])
        self._count(docs, "long", lambda found: [found.fingerprints(self.candidates(found, n), n) for n in range(3, LONGEST + 1)])

    def _count(self, docs: DataFrame, name: str, keys) -> None:
        folder, number, least = self.folder, self.number, self.least

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from shards.counted((np.concatenate(keys(found)) for found in grams(batches)), number, HELD_KEYS)

        def keep(shard: int, table: pa.Table) -> tuple:
            found, counts = shards.received(table)
            shards.save(folder, name, shard, found[counts >= least])
            return shard, int((counts >= least).sum())

        shards.merged(docs.mapInArrow(count, shards.SENT), keep, "shard long, frequent long").agg(F.sum("frequent")).collect()

    def known(self, keys: np.ndarray, name: str) -> np.ndarray:
        """Which of the keys are frequent."""
        different, which = np.unique(keys, return_inverse=True)
        frequent = np.zeros(len(different), bool)
        for shard, at in shards.by_shard(different, self.number):
            frequent[at] = shards.positions(shards.load(self.folder, name, shard), different[at]) >= 0
        return frequent[which]

    def candidates(self, found: Grams, length: int) -> np.ndarray:
        """Where a run begins whose word pairs are all frequent."""
        pairs = found.runs(2)
        frequent = np.zeros(len(found.word) + length, bool)
        frequent[pairs[self.known(found.fingerprints(pairs, 2), "short")]] = True
        starts = found.runs(length)
        return starts[np.logical_and.reduce([frequent[starts + n] for n in range(length - 1)])]

    def spelled(self, found: Grams) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
        """The frequent runs of some texts: language, words, and how often."""
        words = np.array(found.words.cast(pa.large_string()).to_pylist(), object)
        for length in range(1, LONGEST + 1):
            starts = found.runs(length) if length < 3 else self.candidates(found, length)
            keys = found.fingerprints(starts, length)
            frequent = self.known(keys, "short" if length < 3 else "long")
            for shown, counts in found.told_apart(starts[frequent], keys[frequent], length):
                text = words[found.word[shown]]
                for n in range(1, length):
                    text = text + " " + words[found.word[shown + n]]
                yield found.names[found.lang[shown]], text, counts


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """The runs of one to four words found at least ``least`` times in a language
    (``lang``, ``phrase``, ``n_words``, ``f``), and the words of each language
    (``lang``, ``n``). ``docs`` has ``lang`` and ``text``."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = FrequentRuns(docs, least)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in grams(batches):
            for length, (lang, text, counts) in [
                (0, (found.names, [""] * len(found.names), np.bincount(found.lang, minlength=len(found.names)))),
                *((1, part) for part in frequent.spelled(found)),
            ]:
                columns = [pa.array(lang, pa.string()), pa.array(text, pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])

    seen = docs.mapInArrow(spell, "lang string, phrase string, f long")
    counts = stored(seen.groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "phrases")
    phrases = counts.where((F.col("phrase") != "") & (F.col("f") >= least))
    size = F.size(F.split("phrase", " ")).alias("n_words")
    return phrases.select("lang", "phrase", size, "f"), counts.where("phrase = ''").select("lang", F.col("f").alias("n"))


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language: ``lang``,
    ``rank``, ``phrase``, ``a`` (how often it is found), ``l`` and ``r`` (its two
    parts), ``n`` (words of the language) and ``score``.

    A phrase is cut in two where that scores lowest: 2,000,000 a / (l + r), rounded
    down. One that mostly occurs inside a longer one (80% or more) is left out. Equal
    scores go by count, then by the phrase's bytes. Sums and products are decimals, so
    no count is too large.
    """
    phrases, totals = frequent_phrases(docs, least)
    whole = phrases.where("n_words > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    parts = phrases.select("lang", "phrase", "f")

    k, size = F.col("k"), F.col("n_words")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), k).alias("left"), _part(k + 1, size - k).alias("right")
    )
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr("(2000000BD * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(cut)

    spans = F.expr(
        "flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    inner = whole.where("n_words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr("100BD * cast(longer as decimal(20)) >= 80BD * cast(a as decimal(20))")
    alone = scored.join(covers, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    ranked = alone.select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)).alias("group"))
    for scope in (("lang", "group"), ("lang",)):  # the best of each group, then of these
        best = Window.partitionBy(*scope).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
