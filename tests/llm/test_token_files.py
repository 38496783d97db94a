"""Token files against the tokenizer library, and reading parts of them."""

import os
import struct
from zlib import crc32

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from formcast.llm import token_files

TEXTS = ["It's  ten o'clock, dogs'. 's 'sword x's), (a., \u00e9, \u00e9a.! 'll..\n", None, "", " \t", "<|endoftext|>x <|startoftext|>", "<|EndOfText|> A\u0301 A", "İΣ ΣΑΣ é ́a",
         "a b c\u0085d\x1ce", "漢字 1234 !?..", "word " * 40_000, "x" * 3000]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Made-up texts, the last without an id; a second row has the id of the first."""
    rows = [(10 * k, text, k, "s") for k, text in enumerate(TEXTS)] + [(None, "no id", 0, "s"), (0, "other", 0, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, token_ids string").repartition(3)
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    token_files.write_token_files(docs, path, token_files.load_words(spark), 2)
    return rows, path


def test_ids_equal_the_library(spark, written):
    rows, path = written
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {(i, tuple(library.encode(text or "", add_special_tokens=False).ids + [2])) for i, text, *_ in rows}
    files = token_files.read_token_files(spark, path)
    assert {(r.doc_id, tuple(r.token_ids)) for r in files.collect()} == expected


def test_starts_run_through_all_files(spark, written):
    _, path = written
    files = token_files.read_token_files(spark, path)
    got = token_files.with_start(files.withColumn("sum", token_files.ids_checksum()), files).orderBy("start").collect()
    before = 0
    for r in got:
        assert r.start == before and r.n_tokens == len(r.token_ids)
        assert r.sum == crc32(struct.pack(f"<{len(r.token_ids)}I", *r.token_ids))
        before += r.n_tokens
    assert [r.doc_id for r in got] == [None, 0, 0, *range(10, 110, 10)]


def test_readers_take_stripes_and_skip_by_id(spark, tmp_path, monkeypatch):
    """Made-up texts whose ids fill several small stripes; two documents lie in two groups of 1,000 rows."""
    monkeypatch.setitem(token_files.ORC_LAYOUT, "orc.stripe.size", 1 << 18)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat(concat(sha2(string(id), 256), ' '), 4) AS text")
    token_files.write_token_files(docs, str(tmp_path / "files"), token_files.load_words(spark), 2)
    stripes = [orc.ORCFile(str(p)).nstripes for p in (tmp_path / "files").glob("*.orc")]
    assert sum(stripes) > 1
    found = token_files.read_token_files(spark, str(tmp_path / "files")).where("doc_id IN (5, 19000)")
    assert sorted(r.doc_id for r in found.collect()) == [5, 19000]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "files"), token_files.load_words(spark), 2)
    files = token_files.read_token_files(spark, str(tmp_path / "files"))
    assert token_files.with_start(files, files).count() == 0
