"""Language identification with bitmask n-gram filters.

One Bloom filter per language would mean one lookup per language. Here the
filters are sliced by bit: every slot holds a mask with one bit per language,
so the masks of an n-gram's slots, combined with AND, name all languages that
know the n-gram. A text's language is the one whose bit is set most often, once
the hits that its filter's fill rate would give by chance are taken off.

The n-grams of a text are all runs of ``GRAM_BYTES`` bytes, lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacfreq.llm.texts import LOWER, byte_chunks, window_hashes

GRAM_BYTES = 5
SLOTS = 1 << 20
PROBES = 3
UNKNOWN = "und"

# Labelled rows to learn from, at most about.
TRAINING_ROWS = 20_000

# A language knows the n-grams it uses at least this often among its own, and
# at least this share as often as the language that uses them most.
LEAST_RATE = 2e-6
LEAST_SHARE = 0.3


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return ((grams >> np.uint64(20 * probe)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[slot]`` has one bit per entry of ``languages``, packed."""

    languages: list[str]
    masks: np.ndarray

    def chance(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that seem known."""
        bits = np.unpackbits(self.masks, axis=1, count=len(self.languages))
        return bits.mean(axis=0) ** PROBES

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, one bit per language that knows it, packed."""
        found = self.masks[_slots(grams, 0)]
        for probe in range(1, PROBES):
            found &= self.masks[_slots(grams, probe)]
        return found


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each language of ``docs`` (``text``, ``lang``) uses each
    n-gram: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in byte_chunks(batches):
            languages = np.array(part.column("lang").to_pylist())
            for lang in np.unique(languages):
                own = [window_hashes(LOWER[data[bounds[n] : bounds[n + 1]]], GRAM_BYTES) for n in np.flatnonzero(languages == lang)]
                grams, counts = np.unique(np.concatenate(own), return_counts=True)
                columns = [pa.array([str(lang)] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    parts = docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Learn from the rows of ``docs`` that have a text and a ``lang``, or from
    an even sample of about ``rows`` of them if there are more. What reaches
    the driver is one mask per slot at most."""
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = min(1.0, rows / max(1, usable.count()))
    counts = gram_counts(usable.sample(share, seed=1))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy("lang").collect()
    languages = [r["lang"] for r in totals]
    masks = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    if not languages:
        return LanguageFilters([], masks)
    total = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], float(r["total"]))])
    number = F.create_map(*[F.lit(x) for n, lang in enumerate(languages) for x in (lang, n)])
    rate = F.col("n") / total[F.col("lang")]
    used = counts.select("gram", number[F.col("lang")].alias("bit"), rate.alias("rate")).groupBy("gram").agg(
        F.collect_list(F.struct("bit", "rate")).alias("by"), F.max("rate").alias("most")
    )
    known = used.where(F.col("most") >= LEAST_RATE).select("gram", "most", F.explode("by").alias("one"))
    known = known.where(F.col("one.rate") >= LEAST_SHARE * F.col("most"))
    places = F.explode(F.array(*[F.pmod(F.shiftrightunsigned("gram", 20 * p), F.lit(SLOTS)) for p in range(PROBES)]))
    slots = known.select(places.alias("slot"), F.col("one.bit").alias("bit")).groupBy("slot").agg(
        F.collect_set("bit").alias("bits")
    )
    for r in slots.toLocalIterator():
        for bit in r["bits"]:
            masks[r["slot"], bit // 8] |= 128 >> bit % 8
    return LanguageFilters(languages, masks)


def language(text: Column, filters: LanguageFilters) -> Column:
    """The language of a text and its share of all hits, as a struct of
    ``lang`` and ``score``. A text without a letter, or null, is ``und`` with
    score 0; where no n-gram is known (or the text is shorter than one), the
    first learned language is named with score 0. Ties go to the first name."""
    names, chance = np.array([*filters.languages, UNKNOWN]), filters.chance()

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        for part, data, bounds in byte_chunks([whole], limit=1 << 20):
            grams = window_hashes(LOWER[data], GRAM_BYTES)
            bits = np.unpackbits(filters.hits(grams), axis=1, count=len(filters.languages))
            sums = np.zeros((len(grams) + 1, len(filters.languages)), np.int32)
            np.cumsum(bits, axis=0, out=sums[1:])
            first = np.minimum(bounds[:-1], len(grams))
            after = np.maximum(first, bounds[1:] - GRAM_BYTES + 1)
            seen = (after - first)[:, None]
            true = np.clip((sums[after] - sums[first] - seen * chance) / (1 - chance), 0, None)
            best = true.argmax(axis=1)
            score = true[np.arange(len(best)), best] / np.maximum(true.sum(axis=1), 1e-9)
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in part.column(0)])
            langs.append(names[np.where(lettered, best, len(names) - 1)])
            scores.append(np.where(lettered, np.clip(score, 0, 1), 0))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([[], *langs]).astype(str), pa.string()), pa.array(np.concatenate([[], *scores]), pa.float64())],
            ["lang", "score"],
        )

    if not filters.languages:  # nothing was learned
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return identify(text)
