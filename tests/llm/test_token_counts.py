"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tacfreq.llm import tokencounts
from tacfreq.llm.packing import tokenizer_file


@pytest.mark.parametrize("block_bytes", [3000, 32 << 20])
def test_counts_equal_the_library_on_whole_texts(documents, odd_rows, prose, block_bytes):
    # Made up for the test: special tokens written in texts, odd blanks and letters.
    special = ["a<|endoftext|>b c", "<|STARTOFTEXT|> <|startoftext|>", "It's  DON'T x\u0085y é ΟΔΟΣ İ 12,5%"]
    rows = [*odd_rows, *enumerate(special, 100), *((200 + n, prose(n % 5, 300) + ", End.") for n in range(40)), (7, "again")]
    docs = documents(rows)
    plain = Tokenizer.from_file(tokenizer_file())
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert sorted(map(tuple, tokencounts.token_counts(docs, block_bytes=block_bytes).collect())) == sorted(expected)


def test_long_texts_are_split_between_words():
    text = b" one two\tthree" * 9 + b"x" * 50 + b"\n\n"
    assert [word for words in tokencounts.words_in(text, 7) for word in words] == text.split()


def test_counts_of_texts_without_words_and_of_no_texts(documents):
    got = tokencounts.token_counts(documents([(1, None), (None, " \n"), (3, "")])).collect()
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got) == [(0, 0), (0, 0), (2, 0)]
    assert tokencounts.token_counts(documents([])).count() == 0


def test_other_columns_with_clashing_names_are_ignored(spark):
    rows = [("x", "one two", 5, b"p", 9)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, block long, pairs binary, n_tokens long")
    assert [tuple(r) for r in tokencounts.token_counts(docs).collect()] == [("x", 7, 2)]
