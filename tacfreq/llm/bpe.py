"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

A text is encoded match by match of the split pattern. Long texts are first cut
at places where no match can reach across, so the library never sees a huge
text at once and the ids are the same as for the whole.

A null text counts as empty and has no ids. Empty tables give empty results;
rows are independent, so repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 1 << 16

# No match of the pattern spans a word character followed by a blank or a line
# end, nor an ASCII letter next to an ASCII digit.
SAFE_CUT = re.compile(r"\w(?=[ \n])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


def rank_file(folder: str | None = None) -> str:
    """The path of the rank file in a tokenizer folder (by default the one
    that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def encoding(path: str):
    """The encoding of a rank file, loaded once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text every ``size`` characters or at the next safe place."""
    first = 0
    while len(text) - first > size:
        cut = SAFE_CUT.search(text, first + size - 1)
        if not cut:
            break
        yield text[first : cut.end()]
        first = cut.end()
    yield text[first:]


def encode(text: str | None, path: str, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """The ids of a whole text."""
    codec = encoding(path)
    ids = [codec.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text or "", piece_chars)]
    return np.concatenate(ids).astype("<u4", copy=False)


def decode(ids: np.ndarray, path: str) -> bytes:
    """The bytes that ids stand for, also where they end inside a character."""
    return encoding(path).decode_bytes(ids.tolist())


def token_ids(text: Column, path: str | None = None) -> Column:
    """The ids of a text column, as an array of integers."""
    path = path or rank_file()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([encode(t.as_py(), path).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    return ids(text)


def token_bytes(ids: Column, path: str | None = None) -> Column:
    """The bytes of a column of ids; null for null."""
    path = path or rank_file()

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else decode(np.array(r, "<u4"), path) for r in rows.to_pylist()], pa.binary())

    return data(ids)


def round_trip(text: Column, path: str | None = None) -> Column:
    """Encode and decode in one pass over the texts: a struct of the number of
    ids and the SHA-256 digests of the ids (as little-endian unsigned 32-bit
    integers) and of the decoded bytes."""
    from hashlib import sha256

    path = path or rank_file()

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = encode(text.as_py(), path)
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(decode(ids, path)).hexdigest()))
        counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digests(text)
