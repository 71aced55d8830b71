"""Token counts of documents without making their ids.

The tokenizer never joins across white space, so a text has as many tokens as
its words have pieces. Each task turns a block of documents into their words'
frequencies and a list of the block's different words. The words are dealt out by
their checksum, so that equal ones meet: each different word of the corpus is
tokenized once, and its number of pieces goes back to the blocks that asked. There
the pieces are joined to the frequencies and summed per document.

A word in every document is sent once per block, so no word is too frequent. A null
text counts as empty and has no tokens; rows are independent, so repeated rows give
repeated results, and other columns of the documents are ignored. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.llm.packing import tokenizer_file
from tacfreq.llm.shards import shard_number
from tacfreq.llm.texts import byte_chunks
from tacfreq.storage import stored

BLOCK_BYTES = 32 << 20

# Longer texts are split into words this many bytes at a time.
SPLIT_BYTES = 1 << 20

BLANK = re.compile(rb"[ \t\n\r\x0b\f]")


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a file, loaded once per Python worker. Tasks are the unit
    of parallel work, so the library starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def piece_numbers(words: list[bytes], path: str) -> list[int]:
    """The number of tokens of each word. Special tokens written in a text are
    found as the library does by default; none are added."""
    texts = [word.decode() for word in words]
    return [len(found) for found in tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


def packed(values: np.ndarray) -> bytes:
    """Whole numbers compressed, the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, number: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * number, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def words_in(text: bytes, size: int = SPLIT_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, a part of about ``size`` bytes at a time."""
    first = 0
    while first < len(text):
        blank = BLANK.search(text, first + size)
        after = blank.end() if blank else len(text)
        yield text[first:after].split()
        first = after


def frequencies(texts: Iterable[bytes], parts: int) -> tuple[list[dict], dict]:
    """The different words of some texts, as one list for each part that has any,
    and how often each text has them: sorted pairs of a text and a word (as
    ``text * words + word``, given by their gaps) and the times of each pair. Words
    are numbered in the order of the lists."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows, lengths = [], []
    for text in texts:
        seen = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in words_in(text)]
        rows += seen
        lengths.append(sum(map(len, seen)))
    words = list(number)
    part = np.fromiter((zlib.crc32(word) % parts for word in words), np.int64, len(words))
    order = np.argsort(part, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    lists = [
        {"part": int(p), "words": b" ".join(words[n] for n in order[cuts[p] : cuts[p + 1]])}
        for p in np.flatnonzero(np.diff(cuts))
    ]
    used = place[np.concatenate(rows)] if rows else np.zeros(0, np.int64)
    pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(words) + used, return_counts=True)
    return lists, {
        "n_words": len(words), "n_pairs": len(pairs),
        "pairs": packed(np.diff(pairs, prepend=0)), "times": packed(times),
    }


def word_blocks(docs: DataFrame, parts: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of documents: their ids and bytes, their words'
    frequencies and the lists of different words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, doc_id array<{kind}>, n_bytes array<long>, n_words long, n_pairs long, "
        "pairs binary, times binary, lists array<struct<part: int, words: binary>>"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        list_type = pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary())]))
        for block, (batch, data, bounds) in enumerate(byte_chunks(batches, limit=block_bytes), first):
            data = memoryview(data)
            lists, found = frequencies((bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])), parts)
            ids, whole = batch.column("doc_id"), pa.array([0, len(batch)], pa.int32())
            columns = {
                "block": pa.array([block]),
                "doc_id": pa.ListArray.from_arrays(whole, ids),
                "n_bytes": pa.ListArray.from_arrays(whole, pa.array(np.diff(bounds))),
                **{name: pa.array([value]) for name, value in found.items()},
                "lists": pa.array([lists], list_type),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def counted_words(lists: DataFrame, path: str) -> DataFrame:
    """The pieces of the words of each list (``block``, ``part``, ``words``), in
    their order. Equal words stand in lists of one part, which one task reads in a
    row, so each is tokenized once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            pieces = []
            for part, words in zip(batch.column("part").to_pylist(), batch.column("words")):
                if part != current:
                    current, known = part, {}
                words = words.as_py().split(b" ")
                new = [word for word in words if word not in known]
                known.update(zip(new, piece_numbers(new, path)))
                pieces.append(np.fromiter(map(known.__getitem__, words), "<u4", len(words)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("part"), pa.array(pieces, pa.binary())], ["block", "part", "pieces"]
            )

    dealt = lists.repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "block long, part int, pieces binary")


def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with the pieces of their words added up."""
    for batch in batches:
        for row in range(len(batch)):
            ids, n_bytes = (batch.column(name)[row].values for name in ("doc_id", "n_bytes"))
            n_words, n_pairs, pairs, times, answers = (
                batch.column(name)[row].as_py() for name in ("n_words", "n_pairs", "pairs", "times", "answers")
            )
            tokens = np.zeros(len(ids), np.int64)
            if n_pairs:
                pieces = np.frombuffer(b"".join(answer["pieces"] for answer in answers), "<u4")
                text, word = np.divmod(np.cumsum(unpacked(pairs, n_pairs)), n_words)
                np.add.at(tokens, text, pieces[word] * unpacked(times, n_pairs))
            yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, path: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The UTF-8 bytes and tokens of every document: ``doc_id``, ``n_bytes``,
    ``n_tokens``. ``path`` is a tokenizer file of the library ``tokenizers`` whose
    tokens never cover white space; ``block_bytes`` of text are held at once."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(word_blocks(docs, shard_number(docs.sparkSession), block_bytes), "word-blocks")
    lists = blocks.select("block", F.explode("lists").alias("list")).select("block", "list.*")
    answers = counted_words(lists, path or tokenizer_file()).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "pieces"))).alias("answers")
    )
    joined = blocks.drop("lists").join(answers, "block", "left")
    return joined.mapInArrow(summed, f"doc_id {kind}, n_bytes long, n_tokens long")
