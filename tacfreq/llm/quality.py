"""Quality rules as a short-circuit cascade.

Every rule looks at a whole text and may reject it. What a rule costs and how
much it rejects is measured on a sample; the rules then run in the order of
rejections per second, and a text that one rule rejects is not shown to the
next. The order changes the time, never the verdict.

A null text counts as empty. Rows are judged one by one: repeated rows get
equal verdicts, and an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rows that the sample for ordering the rules holds, at most about.
SAMPLE_ROWS = 2000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(windows) + shift] |= repeated
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, repeated words."""
    words = text.split()
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
    )


def fails_base(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or mostly passages that the text itself repeats."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


# Each rule tells whether a text is to go. The limits leave ordinary prose,
# lists, tables of figures and code well alone.
def _symbols(text: bytes) -> bool:
    return 10 * (len(text) - len(text.translate(None, SYMBOLS))) > len(text)


def _shouting(text: bytes) -> bool:
    """Mostly capitals; a few of them in a text of another script are fine."""
    small = len(text) - len(text.translate(None, ascii_lowercase.encode()))
    capital = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    return capital > max(3 * small, len(text) // 4)


def _exclaiming(text: bytes) -> bool:
    return 2 * text.count(b"!") > len(text.split())


def _lines(text: bytes) -> bool:
    return 2 * repeated_lines(text) > 1 + text.count(b"\n")


def _marks(text: bytes) -> bool:
    """Mostly digits and punctuation."""
    marks = len(text) - len(text.translate(None, (digits + punctuation).encode()))
    return 2 * marks > len(b"".join(text.split()))


def _fragments(text: bytes) -> bool:
    """Cells between bars, not sentences."""
    return 5 * text.count(b" | ") > len(text.split())


RULES: dict[str, Callable[[bytes], bool]] = {
    "symbols": _symbols,
    "shouting": _shouting,
    "exclaiming": _exclaiming,
    "repeated_lines": _lines,
    "marks": _marks,
    "fragments": _fragments,
}


def measured_order(docs: DataFrame, rules: dict[str, Callable] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules in the order of texts rejected per second, measured on a
    sample of about ``sample_rows`` rows where the data lie."""

    def trial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(0)]
            rows = []
            for name, rule in rules.items():
                began = time.perf_counter()
                gone = sum(map(rule, texts))
                rows.append((name, gone, time.perf_counter() - began))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "gone", "seconds"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    found = docs.select("text").sample(share, seed=1).mapInArrow(trial, "rule string, gone long, seconds double")
    worth = {
        r["rule"]: (r["gone"] + 1) / (r["seconds"] + 1e-6)
        for r in found.groupBy("rule").agg(F.sum("gone").alias("gone"), F.sum("seconds").alias("seconds")).collect()
    }
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def passes(text: bytes, order: Iterable[str], rules: dict[str, Callable] = RULES) -> bool:
    """Whether no rule rejects a text; the first that does ends the search."""
    return not any(rules[name](text) for name in order)


def verdict(text: Column, order: list[str]) -> Column:
    """The statistics of a text and the cascade's verdict, as a struct of
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = (value.as_py() or "").encode()
            found = statistics(text)
            failed = fails_base(found[0], found[4])
            rows.append((*found, failed, not failed and passes(text, order)))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "base_failed", "kept"])

    return judge(text)


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document with its statistics and verdict."""
    found = verdict(F.col("text"), measured_order(docs)).alias("found")
    return docs.select("doc_id", found).select("doc_id", "found.*")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of the documents that pass, with all their columns."""
    return docs.where(verdict(F.col("text"), measured_order(docs))["kept"])
