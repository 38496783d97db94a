"""The corpus operators on small made-up texts, against brute force, round trips and exact cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formcast.llm import (byte_pairs, chunk_recipes, content_chunks, decontaminate, jobs, language_id, perspectives,
                          quality, sharding, simhash, suffixes)
from formcast.llm.components import connected_components
from formcast.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, kept boolean, score string"
WORDS = "alpha beta gamma delta omega sigma kappa lambda theta zeta iota rho".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up documents: nulls, blanks, a very long text, repeated words, copies and near copies."""
    base, passage = prose(1, 300), prose(2, 80)
    texts = [base, base.replace(" ", "  "), base + " more", None, "", " ", "x", passage, f"{prose(3, 90)} {passage} {prose(4, 50)}",
             f"{prose(5, 9)}\n{passage}", "ab " * 700, prose(6, 30_000), "\u00e9\u6f22" * 300, "<|endoftext|>  a\n\n b's"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "en", True, "s") for i, t in odd_texts]
    return stored(spark.createDataFrame(rows + [rows[0], (None, "no id", None, None, None)], SCHEMA), "test")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_duplicates_for_good_and_poor_digests(docs, odd_texts, digest):
    got = {r.doc_id: r for r in chunk_recipes.exact_duplicates(docs, digest=digest).collect()}
    first = {}
    for i, text in odd_texts:
        norm = re.sub(chunk_recipes.WHITE_SPACE, " ", text or "")
        keep = first.setdefault(norm, i)
        assert (got[i].keep_id, got[i].kept) == (keep, keep == i)
        assert got[i].text_sha256 == hashlib.sha256(norm.encode()).hexdigest()
    assert got[0].group_size == 3 and got[None].kept


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    got = {frozenset(r) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert got == want


def test_near_duplicates_of_odd_texts(docs, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[1].component_id == 0 and got[5].component_id == 3 and got[3].fingerprint == "0" * 16
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("stage", [chunk_recipes.without_copies, simhash.one_of_each])
def test_copies_go_by_id_and_text(spark, stage):
    """Made-up rows: id 2 belongs to a copy and to a text of its own, and one copy has no id."""
    copied, own, other = prose(50, 100), prose(51, 100), prose(52, 100)
    rows = [(1, copied), (2, copied), (2, own), (None, copied), (None, other)]
    got = stage(stored(spark.createDataFrame(rows, "doc_id long, text string"), "test")).collect()
    assert {tuple(r) for r in got} == {(1, copied), (2, own), (None, other)} and len(got) == 3


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 102), (102, 101), (100, 102)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeated_strings_match_brute_force(docs, odd_texts, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in suffixes.without_repeated_strings(rows, 200).collect()}
    count = {}
    raws = {i: (t or "").encode() for i, t in odd_texts}
    for raw in raws.values():
        for k in range(len(raw) - 199):
            count[raw[k:k + 200]] = count.get(raw[k:k + 200], 0) + 1
    for i, raw in raws.items():
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if count[raw[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(raw, np.uint8)[~gone]), i
        assert got[i].n_removed == gone.sum()


def test_interval_expansion_matches_counting():
    """Made-up texts over few letters, so that strings of every length repeat."""
    chance = random.Random(3)
    for length in (1, 2, 5, 9, 17, 30) * 30:
        parts = ["".join(chance.choices("abc", k=chance.randint(0, 60))) for _ in range(4)]
        text = b"".join("".join(chance.choices(parts, k=2)).encode() + suffixes.END for _ in range(4))
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        times = Counter(strings)
        expected = [i for i, string in enumerate(strings) if times[string] > 1 and suffixes.END not in string]
        assert suffixes.repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == expected


def test_repeated_passages_stay_once(docs, empty):
    got = {r.doc_id: r for r in content_chunks.without_repeats(docs).collect()}
    assert got[7].n_removed == 0 and got[8].n_removed > 500 and got[9].n_removed > 500
    assert got[1].n_removed == 0 or got[1].text != ""
    assert got[11].n_removed == 0 and got[3].text == "" and len(got) == 15
    assert content_chunks.without_repeats(empty).count() == 0


def test_tokens_equal_the_library(spark, docs, odd_texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pairs = Tokenizer.from_file(file), byte_pairs.load_byte_pairs(spark, file)
    got = {r.doc_id: r for r in byte_pairs.decoded(byte_pairs.encoded(docs, pairs), pairs).collect()}
    signs = "".join(f"a{chr(c)} {chr(c)}b1{chr(c)} " for c in [*range(0x250), 0x2003, 0x3000, 0x4E00, 0x0661, 0x1F600])
    assert np.frombuffer(pairs.value.encode(signs), "<u4").tolist() == library.encode(signs, add_special_tokens=False).ids
    for i, text in odd_texts:
        ids = np.frombuffer(bytes(got[i].token_ids), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids and got[i].decoded == (text or "")


def test_shards_are_even_and_slots_gapless(spark):
    rows = stored(spark.createDataFrame([(k, 50 + k * 37 % 900, 0 if k % 3 else k % 5) for k in range(2000)],
                                        "doc_id long, size long, old_shard long"), "test")
    got = sharding.resharded(rows, 7).collect()
    for shard in range(7):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 950 and len(got) == 2000


def test_changed_shards_are_rewritten_with_every_row(spark):
    """Made-up rows, some without an id, some with the same id and some given twice. The long text stays alone in its shard."""
    rows = [(k if k % 10 else None, f"{k} " + "x" * (k % 50), k % 2) for k in range(600)]
    rows += [(7, "another text", 0), rows[8], rows[8], (1000, "y" * 7000, 3)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, at long"), "test")
    got = sharding.rewrite_shards(docs, 4, F.col("at"), F.octet_length("text").cast("long"))
    assert Counter((r.doc_id, r.text, r["at"]) for r in got.collect()) == Counter(rows)
    written = [file for file in got.inputFiles() if "/shards/" in file]
    assert {re.search(r"shard=(\d)", file)[1] for file in written} == {"0", "1", "2"}
    assert spark.read.parquet(written[0].split("/shard=")[0]).count() == len(rows) - 1
    for shard in range(4):
        slots = sorted(r.slot for r in got.where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots))) and slots


def test_rewritten_shards_keep_columns_of_any_name(spark):
    """Made-up rows with the names that resharding uses itself; only a former shard and slot are replaced."""
    names = ["block", "start", "size", "old_shard", "run", "within", "row", "bytes", "a.b"]
    rows = [(k, "x" * (k % 40), *range(k, k + len(names)), -1, -2) for k in range(200)]
    docs = stored(spark.createDataFrame(rows, ["doc_id", "text", *names, "shard", "slot"]), "test")
    got = sharding.rewrite_shards(docs, 3, F.col("doc_id") % 2, F.octet_length("text").cast("long") + 8)
    assert got.columns == docs.columns
    assert sorted(tuple(r)[:-2] for r in got.collect()) == [r[:-2] for r in rows]
    assert {r.shard for r in got.collect()} == {0, 1, 2}


def test_even_shards_stay_where_they_are(spark):
    docs = stored(spark.createDataFrame([(k, "x" * 10, k % 3) for k in range(30)], "doc_id long, text string, at long"), "test")
    got = sharding.rewrite_shards(docs, 3, F.col("at"), F.octet_length("text").cast("long"))
    assert not [file for file in got.inputFiles() if "/shard=" in file]
    assert {(r.doc_id, r.shard) for r in got.collect()} == {(k, k % 3) for k in range(30)}


def test_the_shard_job_reads_what_it_wrote(spark, sf001):
    got = jobs.even_shards(spark, sf001)
    assert all("/shard=" in file for file in got.inputFiles())
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in got.collect()} == {i: len(text.encode()) + 8 for i, text in docs.items()}


def test_flow_moves_the_fewest_bytes():
    assert sharding.cheapest_flow([90, 10], [40, 40, 20]) == {(0, 0): 40, (1, 1): 10, (0, 1): 30, (0, 2): 20}


def test_leaks_are_found_and_clean_texts_left(spark, empty):
    items = spark.createDataFrame([(1, f"{prose(20, 15)}. {prose(21, 8)}."), (2, prose(22, 30)), (3, None), (4, "...")],
                                  "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    docs = spark.createDataFrame([(1, f"{prose(30, 200)} {texts[1].upper()} {prose(31, 40)}"), (2, prose(32, 400)),
                                  (3, f"{prose(20, 15)}. {prose(33, 50)}"), (4, None), (5, texts[2])], "doc_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.with_leaks(docs, items).collect()}
    assert got == {1: [1], 2: [], 3: [], 4: [], 5: [2]}
    assert decontaminate.with_leaks(empty, items.limit(0)).count() == 0


def test_every_speaker_becomes_the_assistant(spark):
    turns = spark.createDataFrame([(1, 0, "system", "S"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 1, "ann", "hi"),
                                   (1, 3, None, None), (2, None, "ann", "late <|im_end|>")], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in perspectives.rotated_dialogues(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann")}
    ann = got[1, "ann"]
    assert ann.text.startswith("<|im_start|>system\nS<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\n")
    assert [ann.text[m.start:m.stop] for m in ann.mask] == ["hi<|im_end|>\n"] and ann.n_turns == 4
    assert got[2, "ann"].text.count("<|im_end|>") == 1


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    right = jobs.languages(spark, folder).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    right = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert all(r[1] > 0.9 for r in right)


def test_classifiers_on_odd_texts(docs, empty):
    known = language_id.language_dictionaries(docs)
    got = {r.doc_id: r.language for r in language_id.identified(docs, known).collect()}
    assert got[3].lang == got[4].lang == "und" and got[0].lang == "en"
    model = quality.fit_quality(docs, empty.select("doc_id", F.lit(1).alias("quality")))
    assert {r.score for r in quality.scored(docs, model).collect()} == {0.5}
