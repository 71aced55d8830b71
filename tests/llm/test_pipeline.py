"""The corpus pipeline on documents made for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture
def store(spark, documents, prose, tmp_path):
    passage = prose(900, 60)
    rows = [(n, prose(n, 150)) for n in range(30)]
    rows += [(100, prose(3, 150)), (101, prose(50, 100) + " " + passage), (102, prose(51, 100) + " " + passage)]
    rows += [(103, "### " * 100), (104, None)]
    # An invented insult.
    rows += [(200 + n, prose(300 + n, 80) + " gribloid") for n in range(12)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 200)) for i, _ in rows if i != 211]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, store, prose):
    docs = spark.read.parquet(f"{store}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, store).cache()
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not {103, 104} & set(kept["quality_rules"])
    assert set(kept["quality_rules"]) - set(kept["toxicity"]) == set(range(200, 212))
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {100}
    assert set(kept["repeated_passages"]) == {*range(30), 101, 102}
    assert len(kept["repeated_passages"][102]) < len(prose(51, 100)) + 60
    placed = corpus_pipeline.run(spark, store)
    assert {r["doc_id"] for r in placed.collect()} == {*range(30), 101, 102}
