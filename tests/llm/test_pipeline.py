"""The corpus pipeline on small made-up texts."""

import random

import pytest

import corpus_pipeline
from formcast.llm import byte_pairs
from formcast.llm.storage import stored

#: Names that the stages use themselves.
CLASHING = ["of", "text_sha256", "text_hash", "leaks", "quality_score", "others", "a.b", "chunks", "score"]


def test_token_ids_are_decoded_again(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "two  words\n"), (2, None), (3, "é漢 <|endoftext|>")], "doc_id long, text string")
    assert {r.doc_id: r.restored for r in corpus_pipeline.tokens(spark, docs, "").collect()} == {1: True, 2: True, 3: True}
    monkeypatch.setattr(byte_pairs.BytePairs, "decode", lambda self, ids: "two  words\n")
    assert {r.doc_id: r.restored for r in corpus_pipeline.tokens(spark, docs, "").collect()} == {1: True, 2: False, 3: False}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up benchmark and labels: texts of one kind of words are good, of the other poor."""
    top = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, texts()[7][1])], "item_id long, text string").write.parquet(f"{top}/benchmark.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k in range(20, 180)], "doc_id long, quality int").write.parquet(f"{top}/labels.parquet")
    return str(top)


def texts():
    chance = random.Random(4)
    rows = [(k, " ".join(chance.choice("river stone walks under old green bridge near town".split()) + str(chance.randrange(50))
                         if k < 100 else chance.choice("buy click $$$ win !!!".split()) for _ in range(60))) for k in range(180)]
    rows[1] = (1, rows[0][1])
    rows[2] = (2, rows[0][1].replace("river", "river", 1) + " end")
    return rows


def test_each_stage_keeps_clean_documents_and_all_columns(spark, folder):
    """Good documents pass, poor ones, copies and the benchmark's text go. One row has no id, one is given twice."""
    rows = texts()
    rows += [(None, rows[5][1] + " and more words of its own " * 9), rows[9]]
    docs = stored(spark.createDataFrame([(i, t, *range(len(CLASHING))) for i, t in rows],
                                        ", ".join(["doc_id long", "text string", *[f"`{c}` int" for c in CLASHING]])), "test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", *CLASHING]
    got = docs.collect()
    assert {tuple(r[2:]) for r in got} == {tuple(range(len(CLASHING)))}
    kept = {r.doc_id for r in got}
    assert {0, 3, 4, 5, 6, 8, 9, None} <= kept and not kept & {1, 7, *range(100, 180)}


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.count() == 0 and docs.columns == ["doc_id", "text", "lang"]
    assert corpus_pipeline.tokens(spark, docs, folder).count() == 0
