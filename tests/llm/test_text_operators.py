"""Operators that judge or rewrite texts one by one, against plain versions."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tacfreq.llm import bpe, language, packing, pages, quality, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_bpe_equals_the_library_on_whole_texts(documents, odd_rows, prose):
    rows = [*odd_rows, (100, prose(1, 4000) + "  \n\n x1y2 it's  ")]
    codec = bpe.encoding(bpe.rank_file())
    for _, text in rows:
        ids = codec.encode_ordinary(text or "")
        assert bpe.encode(text, bpe.rank_file(), piece_chars=50).tolist() == ids
    got = documents(rows).select("doc_id", bpe.token_ids(F.col("text")).alias("ids"))
    back = got.select("doc_id", bpe.token_bytes(F.col("ids")).alias("bytes")).collect()
    assert {r["doc_id"]: bytes(r["bytes"]) for r in back} == {i: (t or "").encode() for i, t in rows}
    trip = documents(rows).select("text", bpe.round_trip(F.col("text")).alias("r")).collect()
    assert all(r["r"]["decoded_sha256"] == sha256((r["text"] or "").encode()).hexdigest() for r in trip)


def test_quality_statistics_match_a_plain_count(odd_rows, prose):
    texts = [t or "" for _, t in odd_rows if len(t or "") < 5000]
    texts += ["a b c a b c d\nx y\nx y\n\nx y ", "# $1 <b>\n \n", prose(1)]
    for text in texts:
        words = WORDS.findall(text)
        windows = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {n + k for n, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert quality.statistics(text.encode()) == expected


def test_quality_keeps_prose_and_rejects_junk(documents, odd_rows, prose):
    good = [(n, prose(n)) for n in range(5)]
    # Corrupted on purpose for the test.
    junk = [(10, prose(1).replace(" ", "### ")), (11, prose(2).upper().replace(" ", "!! ")), (12, "Ha " * 200), (13, "short")]
    docs = documents([*good, *junk])
    kept = {r["doc_id"] for r in quality.kept_documents(docs).collect()}
    assert kept == {n for n, _ in good}
    assert quality.kept_documents(docs).columns == docs.columns
    assert quality.judged(documents(odd_rows)).where("kept is null").count() == 0
    assert quality.judged(documents([])).count() == 0


def test_capitals_in_a_text_of_another_script_are_fine():
    text = "станция приняла сигнал ГЛОНАСС и GPS вечером ".encode()
    assert quality.passes(text * 10, quality.RULES)
    assert not quality.passes(b"BUY THIS NOW OR NEVER " * 10, quality.RULES)


def test_rule_order_never_changes_the_verdict(prose):
    texts = [prose(n).encode() for n in range(5)] + [b"### " * 90, b"AB!! " * 90]
    orders = [list(quality.RULES), list(reversed(quality.RULES))]
    assert len({tuple(quality.passes(t, order) for t in texts) for order in orders}) == 1


def test_language_of_held_out_texts(spark, documents, odd_rows):
    # Invented languages with syllables of their own.
    import random

    tongues = {"aa": "ka ro mi tun sel".split(), "bb": "pf sch ung ein ver".split()}

    def write(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(tongues[lang], k=2)) for _ in range(60))

    rows = [(n, write(lang, n), lang) for n in range(40) for lang in tongues]
    train = spark.createDataFrame([*rows, (99, None, "aa"), (98, "ka", None)], "doc_id long, text string, lang string")
    filters = language.train(train)
    test = documents([(n, write(lang, 1000 + n)) for n, lang in enumerate(["aa", "bb"] * 5)])
    got = test.select("doc_id", language.language(F.col("text"), filters).alias("l")).orderBy("doc_id").collect()
    assert [r["l"]["lang"] for r in got] == ["aa", "bb"] * 5
    odd = documents(odd_rows).select("text", language.language(F.col("text"), filters).alias("l")).collect()
    for r in odd:
        assert (r["l"]["lang"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
        assert 0 <= r["l"]["score"] <= 1
    nothing = language.train(train.limit(0))
    assert test.select(language.language(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0]["l"] == "und"


def test_toxicity_sees_through_disguise(spark, documents, odd_rows, prose):
    # An invented insult, and disguised forms of it made up for the test.
    insult = "gribloid"
    rows = [(n, prose(n, 40) + (f" {insult} " if n % 4 == 0 else " ") + prose(-n, 9)) for n in range(160)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n, _ in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.training_rows(documents(rows), labels))
    forms = ["gribloid", "GRIBLOID!!", "gr1bl0id", "griiiibloid", "g r i b l o i d", "g.r.i.b.l.o.i.d", "gribloid###"]
    tests = [(n, f"{prose(500 + n, 30)} {form} {prose(600 + n, 5)}") for n, form in enumerate(forms)]
    clean = [(100 + n, prose(700 + n, 50)) for n in range(10)]
    got = documents([*tests, *clean]).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert {r["doc_id"] for r in got if r["s"] >= 0.5} == {n for n, _ in tests}
    odd = documents(odd_rows).select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] < 0.5 for r in odd)


def test_letters_are_counted_over_all_texts(documents, odd_rows, prose, monkeypatch):
    monkeypatch.setattr(toxicity, "HELD_RUNS", 50)
    rows = [*((i, t) for i, t in odd_rows if len(t or "") < 5000), *((100 + n, prose(n, 30)) for n in range(20))]
    expected = Counter()
    for _, text in rows:
        for run in set((text or "").lower().split()):
            for word in re.findall(r"[^\W\d_]+", run):
                expected.update("".join(triple) for triple in zip(" " + " " + word, " " + word, word + " "))
    assert toxicity.letter_counts(documents(rows)) == expected
    assert toxicity.letter_counts(documents([])) == {}
    runs = Counter({"ab,c": 2, "é1": 1, "--": 5})
    whole = {"  a": 2, " ab": 2, "ab ": 2, "  c": 2, " c ": 2, "  é": 1, " é ": 1}
    assert toxicity.letter_triples(runs) == whole
    monkeypatch.setattr(toxicity, "BLOCK_LETTERS", 3)
    assert toxicity.letter_triples(runs) == whole


def test_toxicity_without_labels_or_texts(spark, documents, prose):
    docs = documents([(1, prose(1)), (2, None), (2, None)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(toxicity.training_rows(docs, none), docs)
    assert [r["s"] for r in docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()] == [0, 0, 0]
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), model).alias("s")).count() == 0


def test_toxicity_sees_doubled_stretched_and_spaced_words(spark, documents, prose):
    # An invented insult, and disguised forms of it made up for the test.
    insult = "gribloid"
    rows = [(n, prose(n, 40) + (f" {insult}" if n % 4 == 0 else "")) for n in range(160)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int")
    model = toxicity.train(toxicity.training_rows(documents(rows), labels))
    doubled = [insult[:n] + insult[n - 1 :] for n in range(1, 9)]
    stretched = ["gr" + "i" * 60 + "bloid", "g" * 3000 + "r1bloid"]
    spaced = ["a g r i b l o i d", " ".join(f"kimo{insult}sera"), " ".join((prose(3, 12) + insult + prose(4, 12)).replace(" ", ""))]
    tests = list(enumerate([*doubled, *stretched, *spaced]))
    clean = [(100 + n, " ".join(prose(700 + n, 50).replace(" ", ""))) for n in range(10)]
    got = documents([*tests, *clean]).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert {r["doc_id"] for r in got if r["s"] >= 0.5} == {n for n, _ in tests}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><header><h1>Big  &amp; new</h1></header><p><b>First part.<br>More <a href=x>linked</a> words<p>Second&nbsp;one.</p>
<aside>Aside</aside><form><label>Mail</label></form><p>Last.</p><!-- <p>no</p> --></article></main>
<section id="comments"><p>Nice one, thanks for writing this up, I liked it a lot.</p></section><footer>&copy; site</footer></body>"""


def test_main_text_of_pages(spark):
    assert pages.main_text(PAGE) == "Big & new\nFirst part. More linked words\nSecond one.\nLast."
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), ("<script>x",)], "html string")
    assert [r[0] for r in rows.select(pages.extracted(F.col("html"))).collect()][1:3] == ["", ""]


PROSE = "Some words of real text that go on for a while, "


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article><p>{}</p></article></div>',
    '<div class="no-sidebar"><main><p>{}</p></main></div>',
    '<article><div class="share-price"><p>{}</p></div></article>',
    '<form id="aspnetForm"><div><article><p>{}</p></article></div></form>',
    '<div class="widget"><article><p>{}</p><aside><article>Read this too</article></aside></article></div>',
    '<article><p>{}</p></article><section id="comments"><article>I liked it a lot, thank you for it.</article></section>',
    '<p class="ad">Buy now<p>{}',
    '<div class="menu top-links">Home of all</div><p>{}</p><div id="site-footer">An imprint without links.</div>',
])
@pytest.mark.parametrize("text", [PROSE * 5, "Up three percent"])
def test_names_mark_only_what_they_name(page, text):
    assert pages.main_text(page.format(text)) == text.strip()


def test_main_text_of_a_page_without_article_markup():
    page = f"""<body class="page menu"><form id="aspnetForm"><div id="header">My site</div>
    <ul><li><a href="1">Home</a><li><a href="2">All the news</a></ul><div><h1>The title</h1><p>{PROSE * 4}<p>{PROSE}<p>Short end.</div>
    <ul><li><a href="3">Next</a></ul></form><form><label>Your mail address</label></form>"""
    assert pages.main_text(page) == "\n".join(["The title", (PROSE * 4).strip(), PROSE.strip(), "Short end."])


def test_main_text_of_odd_and_very_long_pages(spark):
    page = "<article>" + f"<p>{PROSE}" * 40_000 + "</b></div>" * 40_000 + "<p>Last"
    rows = spark.createDataFrame([(page, 1), (page, 1), ("<p" * 9, 2)], "html string, text int")
    texts = [r[0] for r in rows.select(pages.extracted(F.col("html"))).collect()]
    assert texts[0] == texts[1] == f"{PROSE.strip()}\n" * 40_000 + "Last"
    assert rows.limit(0).select(pages.extracted(F.col("html"))).count() == 0


def test_labelled_blocks_are_learned():
    wrong = [row for row in pages.LABELLED_BLOCKS if pages.is_main(row[:-1], pages.tree()) != bool(row[-1])]
    assert len(wrong) <= len(pages.LABELLED_BLOCKS) // 10


@pytest.mark.parametrize("capacity", [7, 64])
def test_packing_fills_sequences_without_gaps(documents, odd_rows, prose, capacity):
    rows = [*odd_rows, *((100 + n, prose(n, n % 40)) for n in range(80)), *((300 + n, "same text") for n in range(50))]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(documents(rows), length=capacity, keep_ids=True).cache()
    whole: dict = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(whole.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"]) <= capacity
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        whole[r["doc_id"]] += r["ids"]
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    placed = packing.packed(pieces, ["doc_id", "piece"], capacity).collect()
    assert len(placed) == pieces.count()
    used: dict = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= capacity
    assert len(used) <= 1.1 * sum(used.values()) / capacity + 1
    assert packing.packed(pieces.limit(0), ["doc_id", "piece"]).count() == 0


def test_a_common_length_is_ranked_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 10)
    lengths = [*[9] * 300, *[4] * 150, *[3] * 20]
    rows = spark.createDataFrame([(n, length) for n, length in enumerate(lengths)], "doc_id long, length long")
    placed = packing.packed(rows, ["doc_id"], 9)
    used = {}
    for r in sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(used) == 300 + 75 + 7 and max(used.values()) == 9
