"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tacfreq.llm import ngrams, repeats, simhash, tiles, vectors


def components(links, ids):
    """The least member of each id's group."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("tile_rows", [3, 2000])
def test_simhash_groups_match_all_pairs(documents, odd_rows, prose, monkeypatch, tile_rows):
    monkeypatch.setattr(tiles.tiled, "__defaults__", (tile_rows,))
    rows = list(odd_rows)
    for n in range(12):
        words = prose(n, 400).split()
        for copy in range(6):
            rows.append((100 + 10 * n + copy, " ".join(words)))
            words[random.Random(n + copy).randrange(400)] = "changed"
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: simhash.simhash((t or "").encode()) for i, t in rows}
    assert {i: f"{p:016x}" for i, p in prints.items()} == {i: r["fingerprint"] for i, r in got.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert components(links, prints) == {i: r["component_id"] for i, r in got.items()}
    kept = {r["doc_id"] for r in simhash.first_of_each_group(documents(rows)).collect()}
    assert kept == set(components(links, prints).values())


def test_simhash_finds_all_links_of_a_larger_radius(documents, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: text.cast("long"))
    apart = [0, 11, 22, 33, 44, 54, 60]
    for radius in (5, 6, 7):
        docs = documents([(1, "0"), (2, str(sum(1 << bit for bit in apart[:radius])))])
        assert {r["component_id"] for r in simhash.near_duplicates(docs, radius=radius).collect()} == {1}
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, radius=8)


def test_simhash_buckets_narrow_as_rows_grow_and_miss_no_pair(spark):
    assert [simhash.shared_blocks(4, rows) for rows in (0, 10**6, 10**9, 10**11)] == [2, 2, 3, 4]
    r = random.Random(8)
    for shared in (2, 3, 4):
        rows = []
        for _ in range(100):
            a = r.getrandbits(64)
            b = a ^ sum(1 << bit for bit in r.sample(range(64), 4))
            rows.append(tuple(int(np.uint64(x).astype(np.int64)) for x in (a, b)))
        frame = spark.createDataFrame(rows, "a long, b long")
        both = [frame.withColumnRenamed(c, "print").select(F.array(*simhash.bucket_columns(4, shared)).alias(c)) for c in "ab"]
        found = [[row[0] for row in side.collect()] for side in both]
        assert all(set(x) & set(y) for x, y in zip(*found))


def test_simhash_handles_rows_without_id_and_empty_tables(documents, prose):
    docs = documents([(None, prose(1)), (5, prose(1)), (None, prose(2))])
    assert simhash.first_of_each_group(docs).count() == 3
    assert simhash.near_duplicates(documents([])).count() == 0


def plain_removal(rows):
    """The bytes of each text that stay, and the removed runs, by definition."""
    seen: dict[bytes, int] = {}
    out = {}
    data = sorted((i, (t or "").encode()) for i, t in rows)
    for i, text in data:
        for p in range(len(text) - 49):
            seen.setdefault(text[p : p + 50], i)
    for i, text in data:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if seen[text[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        out[i] = (len(text), int(gone.sum()), len([r for r in gone.tobytes().split(b"\0") if r]), sha256(kept).hexdigest())
    return out


def test_repeats_match_a_plain_search(documents, odd_rows, prose):
    shared = prose(1, 30)
    rows = [*odd_rows, (50, shared), (40, prose(2) + shared + prose(3)), (60, shared[7:57]), (70, shared[7:56])]
    rows += [(80 + n, prose(4, 60)[n : 200 + n] + "é" * 30) for n in range(6)]
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_digests(documents(rows)).collect()}
    assert got == plain_removal(rows)


def test_a_task_sends_a_segment_once_or_for_a_lesser_document():
    sent = repeats.Sent()
    codes = lambda *values: np.array(values, np.uint64)
    assert sent.new(codes(3, 5), np.array([7, 7])).tolist() == [True, True]
    assert sent.new(codes(3, 4, 5), np.array([8, 8, 2])).tolist() == [False, True, True]
    assert sent.new(codes(3, 4, 5), np.array([7, 8, 2])).tolist() == [False] * 3
    assert sent.new(codes(), np.zeros(0, np.int64)).tolist() == []


def test_a_frequent_phrase_is_spread_over_many_tasks(documents, prose, monkeypatch):
    monkeypatch.setattr(repeats.Repeats.__init__, "__defaults__", (50,))
    shared = prose(1, 30)
    rows = [(n, f"{prose(1000 + n, 9)} a frequent phrase {prose(2000 + n, 9)}") for n in range(400)]
    rows += [(500, rows[7][1]), (501, "x " + rows[8][1][20:] + shared), (502, shared)]
    found = repeats.Repeats(documents(rows))
    sizes = [len(repeats.shards.load(found.folder, "codes", shard)) for shard in range(found.number)]
    assert sum(sizes) > 400 and max(sizes) < sum(sizes) / 4
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_digests(documents(rows)).collect()}
    assert got == plain_removal(rows)


def test_documents_without_repeats_keep_their_columns(documents, prose):
    shared = prose(1, 30)
    docs = documents([(1, shared), (2, "x " + shared + " y"), (None, shared), (3, None)])
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert got[2]["text"] == "x  y" and got[2]["n_chars"] == 4
    assert got[None]["text"] == got[1]["text"] == shared and got[3]["text"] is None
    assert repeats.without_repeats(docs).columns == docs.columns
    assert repeats.without_repeats(documents([])).count() == 0


def plain_model(texts):
    """Interpolated modified Kneser-Ney word pairs, written out."""
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(text)
        pairs.update(zip([b"", *text], text))
    ends = Counter(b for _, b in pairs)
    d, e = (ngrams.discounts(*(Counter(c.values())[n] for n in range(1, 5))) for c in (pairs, ends))
    after = defaultdict(float)
    for (a, _), n in pairs.items():
        after[a] += d[min(n, 3)]
    unseen = sum(e[min(n, 3)] for n in ends.values()) / len(pairs)

    def probability(a, b):
        alone = (ends[b] - e[min(ends[b], 3)]) / len(pairs) + unseen / (len(words) + 1)
        if not words[a]:
            return alone
        return (pairs[a, b] - d[min(pairs[a, b], 3)]) / words[a] + after[a] / words[a] * alone

    return words, probability


@pytest.mark.parametrize("block_words", [100, ngrams.BLOCK_WORDS])
def test_word_pair_model_matches_a_plain_one(documents, odd_rows, prose, block_words):
    train = [*odd_rows[:7], *((100 + n, prose(n % 7, 50 + n)) for n in range(20))]
    model = ngrams.WordPairModel(documents(train), block_words)
    assert (len(model.blocks) > 1) == (block_words == 100)
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    words, probability = plain_model([split(t) for _, t in train])
    assert (model.total, model.vocabulary) == (sum(words.values()), len(words))
    assert sum(probability(b"", w) for w in [*words, b"never seen"]) == pytest.approx(1)
    test = [(1, prose(3, 40)), (2, "Never seen words " + prose(99, 20)), (3, None), (4, "")]
    for row in ngrams.scored(documents(test), model).collect():
        text = split(dict(test)[row["doc_id"]])
        assert row["n_tokens"] == len(text) and row["n_known"] == sum(w in words for w in text)
        assert row["score"] == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip([b"", *text], text)))
        base = sum(math.log10((words[w] + 1) / (model.total + len(words) + 1)) for w in text)
        assert row["base_score"] == pytest.approx(base)


def test_word_pair_model_of_nothing(documents):
    model = ngrams.WordPairModel(documents([]))
    assert [r["score"] for r in ngrams.scored(documents([(1, "a b")]), model).collect()] == [0]


@pytest.mark.parametrize("tile_rows", [4, 2000])
def test_vector_links_match_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(tiles.tiled, "__defaults__", (tile_rows,))
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((20, 32))
    rows = []
    for n in range(200):
        vector = centres[n % 20] + random_.standard_normal(32) * random_.choice([0, 0.02, 0.5])
        rows.append((n, [float(x) for x in vector.astype(np.float32)], n % 2 if n % 20 else 0))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, rows[0][1][:5]]
    rows += [(300 + n, v, 0) for n, v in enumerate(odd)] + [(400, rows[0][1], None), (401, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vectors.near_duplicates(frame).collect()}
    unit = vectors.unit_rows(np.array([r[1] for r in rows[:200]]))
    alike = unit @ unit.T >= vectors.LEAST_COSINE
    links = [(a, b) for a in range(200) for b in range(200) if a < b and alike[a, b] and rows[a][2] == rows[b][2]]
    counts = Counter(x for link in links for x in link)
    assert sum(got[n]["n_links"] for n in range(200)) >= 0.9 * 2 * len(links)
    assert all(got[n]["n_links"] <= counts[n] for n in range(200))
    assert {n: got[n]["component_id"] for n in range(200)} == components(links, range(200))
    assert all(r["n_links"] == 0 and r["kept"] for i, r in got.items() if i >= 300)
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 64])
def test_short_codes_leave_out_no_link_and_most_others(size):
    random_ = np.random.default_rng(5)
    rows = vectors.unit_rows(random_.standard_normal((600, size)))
    rows[300:330] = vectors.unit_rows(rows[:30] + 0.19 / size**0.5 * random_.standard_normal((30, size)))
    alike = np.triu(rows @ rows.T >= vectors.LEAST_COSINE, 1).nonzero()
    assert len(alike[0]) >= 10
    table = pa.table({"hash": np.arange(600), "code": vectors.short_codes(rows), "tile": np.ones(600, int), "side": np.zeros(600, int)})
    chosen = {n for batch in vectors.candidates(table) for n in batch.column("hash").to_pylist()}
    assert chosen >= set(np.concatenate(alike).tolist())
    assert size == 3 or len(chosen) < 600


def test_copies_with_signed_zeros_and_repeated_rows_link(spark):
    rows = [(1, [0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (3, [1.0, 0.0], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, hash string")
    got = sorted(map(tuple, vectors.near_duplicates(frame).collect()))
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True)]
