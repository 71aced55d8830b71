"""Toxicity scores that see through disguised spelling.

Noisy-channel restoration: a writer who means ``word`` may type look-alike
characters, repeat letters, or put signs or blanks between them. Each disguised
word becomes a lattice of the letters that its characters may stand for, and a
Viterbi search picks the reading that a character model of all texts finds
likeliest. Ordinary words stay as they are.

The restored words are scored by a decision list learned from labelled texts:
words and word beginnings that almost only toxic texts use, picked one after
the other so that each explains texts that the ones before do not.

A null text counts as empty. Rows are scored one by one: repeated rows get equal
scores, an empty table gives an empty result, and columns other than those named
are never read. Without any labelled row every text scores 0.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacfreq.llm.texts import release_memory
from tacfreq.storage import stored

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "&": "a", "#": "h", "%": "x", "*": "aeiou",
}
WORD = re.compile(r"[^\W\d_]+")
EDGES = "!|(#%&*$+.,;:?'\")]}[{<>=~^`/\\-_"
SILENT = "".join(sign for sign in EDGES if sign not in LOOKALIKES)
SPACED = re.compile(r"(?<!\S)[^\s.,;:](?:[ .\-_*][^\s.,;:]){3,}(?![^\s.,;:!?])")
REPEATED = re.compile(r"([^\W\d_])\1")
# No word needs a letter more than twice in a row.
STRETCHED = re.compile(r"([^\W\d_])\1{2,}")
PURE_NUMBER = re.compile(r"[\W\d_]*\Z")
# What leaving a character out costs, as a log probability.
DROPPED = 4.0

# Labelled rows to learn from, at most about.
TRAINING_ROWS = 20_000
# The least share of all letter triples that a known one has.
RAREST = 1e-6
# Different runs of characters that a task holds before it cuts them into letters.
HELD_RUNS = 200_000
# Characters of text that it reads before it does so anyway, and that it cuts at once.
HELD_LETTERS = 1 << 25
BLOCK_LETTERS = 1 << 20
BEGINNINGS = (5, 6, 7)
LEAST_NEW_TEXTS = 3
LEAST_PRECISION = 0.9
SURE_TEXTS = 30


@dataclass
class ToxicityModel:
    """``letters`` has the log probability of a letter after the two before it;
    ``listed`` the words that several training texts use, sorted, ``chances``
    their log probabilities; ``scores`` the toxicity of words and, with a
    ``*``, of word beginnings."""

    letters: dict[str, float] = field(default_factory=dict)
    unseen: float = -12.0
    scores: dict[str, float] = field(default_factory=dict)
    residual: float = 0.0
    listed: list[str] = field(default_factory=list)
    chances: list[float] = field(default_factory=list)


def readings(word: str) -> list[tuple[str, ...]]:
    """The lattice of a disguised word: for each character the letters that it
    may stand for, with an empty one where it may stand for nothing."""
    steps: list[tuple[str, ...]] = []
    last = ""
    for char in word:
        if char == last and char.isalpha():
            steps.append(("", char))
        elif char.isalpha():
            steps.append((char,))
        elif char in LOOKALIKES:
            steps.append((*LOOKALIKES[char], *("" if char.isdigit() else ("",))))
        last = char
    return steps


def restore(steps: list[tuple[str, ...]], model: ToxicityModel) -> str:
    """The likeliest reading of a lattice by its letters. Of the states that
    end in the same two letters only the best survives a step."""
    settled = _settled(steps)
    letters, unseen = model.letters, model.unseen
    best: dict[str, tuple[float, tuple]] = {("  " + settled)[-2:]: (0.0, ())}
    for step in steps[len(settled) :]:
        after: dict[str, tuple[float, tuple]] = {}
        for state, (score, path) in best.items():
            for letter in step:
                if letter:
                    new, value = state[1] + letter, score + letters.get(state + letter, unseen)
                else:
                    new, value = state, score - DROPPED
                if new not in after or value > after[new][0]:
                    after[new] = value, (path, letter) if letter else path
        best = after
    _, path = max(((score + letters.get(state + " ", unseen), path) for state, (score, path) in best.items()), key=lambda end: end[0])
    return settled + "".join(reversed(list(_unwound(path))))


def _settled(steps: list[tuple[str, ...]]) -> str:
    """The letters before the first character that may stand for several."""
    return "".join(step[0] for step in takewhile(lambda step: len(step) == 1, steps))


def _unwound(path: tuple) -> Iterator[str]:
    """What a path of nested pairs went through, last first."""
    while path:
        path, step = path
        yield step


def listed_words(steps: list[tuple[str, ...]], model: ToxicityModel, spaced: bool) -> list[str]:
    """The likeliest reading of a lattice as words of the training texts: as
    one word or, if ``spaced``, as any number, with word ends put in and
    letters that fit no word left out."""
    listed, chances = model.listed, model.chances
    best: list[tuple[float, tuple]] = [(0.0, ()), *[(-math.inf, ())] * len(steps)]
    for first in range(len(steps) if spaced else min(1, len(steps))):
        score, path = best[first]
        if spaced and score + model.unseen > best[first + 1][0]:
            best[first + 1] = score + model.unseen, path
        settled = "" if spaced else _settled(steps)[: len(steps) - 1]
        begun = {settled: score}
        for place in range(first + len(settled), len(steps)):
            after: dict[str, float] = {}
            for text, value in begun.items():
                for letter in steps[place]:
                    new, cost = text + letter, value if letter else value - DROPPED
                    if cost <= after.get(new, -math.inf):
                        continue
                    at = bisect_left(listed, new)
                    if at == len(listed) or not listed[at].startswith(new):
                        continue
                    after[new] = cost
                    if new and listed[at] == new and (spaced or place + 1 == len(steps)) and cost + chances[at] > best[place + 1][0]:
                        best[place + 1] = cost + chances[at], (path, new)
            begun = after
            if not begun:
                break
    return list(_unwound(best[-1][1]))


def words(text: str, model: ToxicityModel, known: dict[str, tuple[str, ...]]) -> set[str]:
    """The different words of a text, lower-cased, disguised ones restored as
    well. ``known`` remembers what each run of characters gave."""
    text = text.lower()
    runs = set(text.split())
    runs.update(re.sub(r"[ .\-_*]", "", run) + "\0" for run in SPACED.findall(text))
    found: set[str] = set()
    for run in runs:
        own = known.get(run)
        if own is None:
            own = known[run] = tuple(_readings_of(run, model))
        found.update(own)
    return found


def _readings_of(run: str, model: ToxicityModel) -> set[str]:
    spaced = run.endswith("\0")
    run = run.rstrip("\0")
    found = set(() if spaced else WORD.findall(run))
    core = run.strip(EDGES)
    if PURE_NUMBER.match(run) or not (spaced or not core.isalpha() or REPEATED.search(core)):
        return found
    signs = run.strip(SILENT)
    for form in {core, signs.rstrip(EDGES), signs.lstrip(EDGES)} if signs != core else (core,):
        steps = readings(STRETCHED.sub(r"\1\1", form))
        likely = listed_words(steps, model, False)
        found.update(likely)
        if form and not (likely and core.isalpha()):
            found.add(restore(steps, model))
        if spaced:  # one word may end with the letter that the next begins with
            found.update(listed_words(readings(STRETCHED.sub(r"\1\1\1\1", form)), model, True))
    return found


def features(found: Iterable[str]) -> set[str]:
    """Words, and their beginnings marked with a ``*``."""
    out = set(found)
    for word in list(out):
        out.update(word[:size] + "*" for size in BEGINNINGS if len(word) > size)
    return out


def letter_triples(runs: Counter[str]) -> Counter[str]:
    """How often each letter, or the end, follows two others in the words of the
    counted ``runs`` of characters. Blanks stand around a word."""
    points = np.frombuffer(f"  {' '.join(runs)} ".encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, runs), np.int64, len(runs)) + 1
    times = np.repeat(np.fromiter(runs.values(), np.int32, len(runs)), sizes)
    shown = np.full(int(points.max()) + 1, 32, np.uint64)
    for point in np.flatnonzero(np.bincount(points)):
        if WORD.match(chr(point)):
            shown[point] = point
    found: Counter[str] = Counter()
    for first in range(0, len(times), BLOCK_LETTERS):
        letters = shown[points[first : first + BLOCK_LETTERS + 2]]
        second, third = letters[1:-1], letters[2:]
        own = np.flatnonzero((second != 32) | (third != 32))
        earlier = np.where(second == 32, second, letters[:-2])
        codes = earlier << np.uint64(42) | second << np.uint64(21) | third
        codes, which = np.unique(codes[own], return_inverse=True)
        counts = np.bincount(which, times[first : first + BLOCK_LETTERS][own]).astype(np.int64)
        for code, n in zip(codes.tolist(), counts.tolist()):
            found[chr(code >> 42) + chr(code >> 21 & 0x1FFFFF) + chr(code & 0x1FFFFF)] += n
    return found


def letter_counts(texts: DataFrame) -> dict[str, int]:
    """How often each letter follows two others in the words of all ``texts``, a
    repeated word counting once a text. Triples rarer than ``RAREST`` are left
    out, so at most one over ``RAREST`` of them come back, however many texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Counter[str] = Counter()
        triples: Counter[str] = Counter()

        held = 0
        for batch in batches:
            for value in batch.column(0):
                text = (value.as_py() or "").lower()
                runs.update(set(text.split()))
                held += len(text)
                if len(runs) > HELD_RUNS or held > HELD_LETTERS:
                    triples.update(letter_triples(runs))
                    runs.clear()
                    held = 0
        triples.update(letter_triples(runs))
        yield pa.RecordBatch.from_arrays([pa.array(list(triples), pa.string()), pa.array(list(triples.values()), pa.int64())], ["triple", "n"])
        release_memory()

    found = texts.select("text").mapInArrow(count, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    found = stored(found, "letter-triples")
    total = found.agg(F.sum("n")).first()[0] or 0
    return {r["triple"]: r["n"] for r in found.where(F.col("n") >= RAREST * total).collect()}


def word_counts(texts: DataFrame) -> dict[str, int]:
    """The words that more than one of the texts has, and how many have each."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column(0):
                words.update(set(WORD.findall((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    summed = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in summed.where("n > 1").collect()}


def spelling_model(labelled: DataFrame, texts: DataFrame) -> ToxicityModel:
    """The character model of the words of all ``texts``, smoothed, and the list of
    words that several ``labelled`` texts have."""
    triples, listed = letter_counts(texts), sorted(word_counts(labelled).items())
    before: Counter[str] = Counter()
    for triple, n in triples.items():
        before[triple[:2]] += n
    total = sum(n for _, n in listed)
    return ToxicityModel(
        {triple: math.log(n / (before[triple[:2]] + 30)) for triple, n in triples.items()},
        listed=[word for word, _ in listed],
        chances=[math.log(n / total) for _, n in listed],
    )


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` (a boolean) of the documents that ``labels``
    (``doc_id``, ``toxic``) labels, or of an even sample of about ``rows`` of
    the labels if there are more. The bound makes the labels small enough to
    send to every task, so no text is moved to meet its label."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.sample(share, seed=1).select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropDuplicates(["doc_id"])
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")


def train(usable: DataFrame, texts: DataFrame | None = None) -> ToxicityModel:
    """Learn from the rows of ``training_rows``, whose bound also bounds what
    the driver gets, and the letters of all ``texts`` (a ``text`` each, labelled
    or not; those of ``usable`` if none are given)."""
    model = spelling_model(usable, usable if texts is None else texts)

    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            clean: Counter[str] = Counter()
            grams, texts = [], []
            for text, toxic in zip(batch.column(0), batch.column(1)):
                found = features(words(text.as_py() or "", model, known))
                if toxic.as_py():
                    code = hash(text.as_py()) & 0x7FFFFFFFFFFFFFFF
                    grams.extend(found)
                    texts.extend([code] * len(found))
                else:
                    clean.update(found)
            columns = [[*grams, *clean], [*texts, *[None] * len(clean)], [*[0] * len(grams), *clean.values()]]
            kinds = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["feature", "text", "clean"])

    counts = (
        usable.mapInArrow(used, "feature string, text long, clean long")
        .groupBy("feature").agg(F.collect_set("text").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.size("toxic") > 1) & (F.size("toxic") > F.col("clean")))
    )
    toxic_texts = usable.where("toxic").count()
    model.scores, covered = decision_list({r["feature"]: (set(r["toxic"]), r["clean"]) for r in counts.collect()})
    model.residual = min(0.4, max(0, toxic_texts - covered) / max(1, usable.count()))
    return model


def decision_list(counts: dict[str, tuple[set, int]]) -> tuple[dict[str, float], int]:
    """Choose features from the toxic texts and the number of clean texts that
    use each, best first, while one explains enough toxic texts that no chosen
    one does. Chosen ones score their smoothed precision; the others, which
    may be chance, score under one half. Also tells how many texts are
    explained."""
    scores = {f: 0.45 * len(toxic) / (len(toxic) + clean + 3) for f, (toxic, clean) in counts.items()}
    good = {f: toxic for f, (toxic, clean) in counts.items() if len(toxic) >= LEAST_PRECISION * (len(toxic) + clean)}
    queue, covered = [(-len(toxic), f) for f, toxic in good.items()], set()
    heapq.heapify(queue)
    while queue:
        _, feature = heapq.heappop(queue)
        toxic, clean = counts[feature]
        new = len(toxic - covered)
        if new < LEAST_NEW_TEXTS and len(toxic) < SURE_TEXTS:
            continue
        if queue and (-new, feature) > queue[0] and len(toxic) < SURE_TEXTS:
            heapq.heappush(queue, (-new, feature))
            continue
        covered |= toxic
        scores[feature] = 0.5 + 0.5 * len(toxic) / (len(toxic) + clean + 1)
    return scores, len(covered)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, 0 to 1: that of its most telling feature. A text
    without any (an empty or null one too) gets the rate of toxic texts that
    the list leaves unexplained."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known: dict = {}
        told: dict[str, float] = {}
        out = []
        for text in texts:
            found = words(text.as_py() or "", model, known)
            for word in found.difference(told):
                told[word] = max((model.scores.get(f, 0.0) for f in features([word])), default=0.0)
            out.append(max(map(told.__getitem__, found), default=0.0) or model.residual)
            if len(known) > 200_000:
                known.clear()
                told.clear()
        known.clear()
        told.clear()
        release_memory()
        return pa.array(out, pa.float64())

    return score(text)
