"""Odd inputs of the corpus jobs: very long white space, few labels, huge groups of near misses; and the whole pipeline."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import columns, jaccard, jobs, quality
from tidemark.llm.components import components
from tidemark.llm.jaccard import near_copies
from tidemark.llm.mixing import mix_sources
from tidemark.llm.secrets import ALPHABET, _transitions
from tidemark.llm.tokens import TextEncoder, count_tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def test_long_white_space_is_encoded_like_the_tokenizer(vocabulary_file):
    encoder, reference = TextEncoder(vocabulary_file.read_text()), Tokenizer.from_file(str(vocabulary_file))
    for space in (" ", "\n", "\t", " \n", "　"):
        for text in (space * 12_000, "a" + space * 12_000, space * 12_000 + "b", "a" + space * 12_001 + "b c" + space * 10_500 + "!", "x " + space * 20_000 + "\nx"):
            assert encoder.ids(text) == reference.encode(text, add_special_tokens=False).ids


def test_millions_of_spaces_and_line_breaks_are_counted(spark, vocabulary_file):
    texts = spark.createDataFrame([(" ",), ("\n",)], "c string").select(F.concat(F.lit("a"), F.repeat("c", F.lit(5_000_000)), F.lit("b")).alias("text"))
    assert sorted(r[0] for r in texts.select(count_tokens(F.col("text"), vocabulary_file.read_text())).collect())[0] > 2_000_000


def test_slices_bound_rows_too():
    batch = pa.RecordBatch.from_arrays([pa.array(["a"] * 120_001)], ["text"])
    parts = list(columns.slices(iter([batch]), 0))
    assert max(p.num_rows for p in parts) <= columns.SLICE_ROWS < 1 << 16 and sum(p.num_rows for p in parts) == 120_001


def test_few_trusted_texts_among_many_documents_are_all_used(spark, monkeypatch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id")).alias("text"))
    seen = {}
    monkeypatch.setattr(quality, "fit_quality", lambda good, every: seen.update(good=len(good), every=len(every)))
    quality.train_quality(docs, docs.where("doc_id < 50").select("doc_id"), sample=200)
    assert seen["good"] == 50 and 100 < seen["every"] < 320
    monkeypatch.undo()
    for texts, good in ((docs, docs.limit(0)), (docs.limit(0), docs.limit(0))):
        model = quality.train_quality(texts, good.select("doc_id"))
        assert model is quality.UNTAUGHT
        assert {r[0] for r in texts.select(quality.quality_score(F.col("text"), model)).collect()} <= {0.5}


def test_transitions_of_a_very_long_string(spark):
    value = "ab_" * 300_000
    began = time.time()
    pairs = spark.createDataFrame([("xé1",), ("x",), ("",)], "v string").select(_transitions(F.col("v"))).collect()
    width, place = len(ALPHABET) + 1, lambda c: ALPHABET.find(c) + 1
    assert [r[0] for r in pairs] == [[place("x") * width, place("1")], None, None]
    assert spark.createDataFrame([(value,)], "v string").repartition(2).select(F.size(_transitions(F.col("v")))).first()[0] == len(value) - 1
    assert time.time() - began < 60


def test_near_misses_in_a_large_group_hide_no_link(spark):
    # Made-up texts that share a long passage: most reach about 0.6, and one pair reaches the threshold.
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = words(80)
    texts = [" ".join(shared + words(25)) for _ in range(40)]
    texts.append(" ".join([*texts[17].split()[:-8], *words(8)]))
    grams = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(grams):
            for j, b in enumerate(grams):
                if 4 * len(a & b) >= 3 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert len(set(group)) == 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()} == dict(enumerate(group))


def test_sizes_at_the_edge_of_the_threshold(spark):
    # Each shorter text is a part of the longer one, so the sizes alone decide: 75 of 100 runs link, 74 don't.
    rng = random.Random(8)
    common = [f"c{i}" for i in range(6)]
    rows, expected = [], {}
    for i, size in enumerate([100, 99, 90, 76, 75, 74, 73, 60, 10] * 3):
        words = [f"w{rng.randrange(10**6)}" for _ in range(98)] + common
        start = rng.randrange(101 - size)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[start : start + size + 4]))]
        expected |= {2 * i: 2 * i, 2 * i + 1: 2 * i if size >= 75 else 2 * i + 1}
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_mixing_allows_columns_named_like_its_own(spark):
    rows = [(i, f"s{i % 3}", i % 7 + 1, 0, 0, 0, 0, 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, whole int, rest int, stop int, budget int, tokens int")
    mixed = mix_sources(docs, {"origin": F.col("source")}, F.col("n"), 0.5, {"s1": 2.0}).collect()
    total, taken = sum(r[2] for r in rows), {s: sum(r["n_tokens"] for r in mixed if r["origin"] == s) for s in ("s0", "s1", "s2")}
    assert {s: pytest.approx(w * total / 8, abs=7) for s, w in (("s0", 1), ("s1", 2), ("s2", 1))} == taken
    assert len({r["doc_id"] for r in mixed}) == len(mixed)


def test_pipeline_over_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(60))
    texts = [text() for _ in range(30)]
    near = texts[3].replace(texts[3].split()[5], "changed", 1)
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[0], "en", "s0", 1), (51, texts[1].upper(), None, None, None), (52, near, "en", "s1", 1), (None, texts[2], "en", "s0", 1), (None, None, None, None, None), (60, None, "en", "s0", 0), rows[4]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    unique = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert unique.columns == docs.columns
    ids = [r["doc_id"] for r in unique.collect()]
    assert ids.count(None) == 2 and {*range(30), 52, 60, None} == set(ids)
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, unique, str(tmp_path)).collect()]
    assert set(kept) == {*range(30), 60, None}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(packed.columns) >= {"doc_id", "piece", "start", "length", "sequence_id", "offset"}
    assert {r["doc_id"] for r in packed.collect()} <= set(kept)


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_texts_that_share_many_runs_are_sent_for_comparison_once(spark, monkeypatch):
    # Made-up texts: each changes eight words of one base, so any two share about 0.7 of their runs, less than a link needs.
    rng, sent = random.Random(6), []
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(24):
        changed = set(rng.sample(range(400), 8))
        texts.append(" ".join(f"x{i}-{k}" if k in changed else w for k, w in enumerate(base)))
    walk = jaccard.walk_groups

    def counted(groups, *rest):
        sent.append(groups.count())
        return walk(groups, *rest)

    monkeypatch.setattr(jaccard, "walk_groups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert all(r["doc_id"] == r["component_id"] for r in near_copies(docs).collect())
    assert 0 < sent[0] < 10 * len(texts)


def test_sets_that_share_a_run_too_late_form_no_group(spark):
    # Made-up pairs of texts with 100 runs each, one of them shared: only if it is among the first 15 of both could they share 86, as a link needs.
    rng, rows, expected = random.Random(3), [], 0
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    for i in range(0, 600, 2):
        common = words(5)
        pair = [" ".join([*words(40), *common, *words(59)]) for _ in range(2)]
        members, bounds = jaccard.shingles(pa.array(pair))
        x, y = (members[a:b] for a, b in zip(bounds, bounds[1:]))
        assert len(x) == len(y) == 100
        (both,) = set(x.tolist()) & set(y.tolist())
        expected += max(x.tolist().index(both), y.tolist().index(both)) < 15
        rows += [(i, pair[0]), (i + 1, pair[1])]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    places = spark.createDataFrame([(0, 0)], "place int, seen long")
    assert jaccard.rare_members(docs, places, 75).count() == expected > 0


def test_groups_of_links_are_searched_again_only_after_new_links(spark, monkeypatch):
    # Made-up texts that share about 0.7 of their runs: they are compared several times, but none are linked.
    rng, searched = random.Random(6), []
    texts = []
    for i in range(24):
        changed = set(rng.sample(range(400), 8))
        texts.append(" ".join(f"x{i}-{k}" if k in changed else f"w{k}" for k in range(400)))
    search = jaccard.components
    monkeypatch.setattr(jaccard, "components", lambda links: searched.append(1) or search(links))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert all(r["doc_id"] == r["component_id"] for r in near_copies(docs).collect())
    assert len(searched) == 1


def test_component_search_reads_its_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (3, 2), (5, 4), (6, 6)], "a long, b long").mapInArrow(count, "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert read.value == 4
