"""Held-out accuracy of the learnt operators; host rules and shards against plain versions."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import queries
from marquee.llm.host_rules import quality_rules
from marquee.llm.languages import best_path, fit_languages, identify_languages
from marquee.llm.quality_model import fit_quality, score_quality
from marquee.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.samples import documents, prose, texts, word_list


def test_quality_on_held_out_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        found = [r.predicted for r in rows if r.quality == quality]
        assert np.mean(np.array(found) == quality) > 0.8
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_without_labels_and_with_odd_texts(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, fit_quality(docs, labels)).collect())


def test_languages_on_held_out_documents(spark, sf_dir):
    langs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf_dir).where("held_out").join(langs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_spans_scripts_and_texts_without_letters(spark):
    learn = spark.createDataFrame(
        [("the cat and the dog went with them to the house that they have", "en"), ("le chat et les chiens sont dans une maison avec nous pour vous", "fr"),
         ("кошка и собака живут в большом доме", "ru"), (None, "en"), ("x", None)], "text string, lang string")
    model = fit_languages(learn)
    english, french = "the dog and the cat have that house with them ", "les chiens et le chat sont avec une maison pour nous "
    found = [None, "", "12 !!", "собака", english * 3 + french * 3, "日本語"]
    rows = {r.doc_id: r for r in identify_languages(documents(spark, found), model).collect()}
    assert [rows[i].lang for i in range(4)] == ["und", "und", "und", "ru"]
    assert [s.lang for s in rows[4].spans] == ["en", "fr"]
    assert rows[4].spans[0].end == 30
    assert rows[5].lang in model.languages
    assert {r.lang for r in identify_languages(documents(spark), fit_languages(learn.limit(0))).collect()} == {"und"}


def test_best_path_is_optimal():
    rng = np.random.default_rng(2)
    for _ in range(300):
        scores, switch = rng.normal(0, 3, (rng.integers(1, 7), 3)), float(rng.uniform(0, 6))
        worth = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - switch * sum(a != b for a, b in zip(path, path[1:], strict=False))
        best = max(worth(path) for path in np.ndindex(*[3] * len(scores)))
        assert abs(worth(best_path(scores, switch).tolist()) - best) < 1e-9
    # Two columns that share one change beat the column with the best total.
    assert best_path(np.array([[0, 5, -10], [0, -10, 5]]), 6).tolist() == [1, 2]


def test_base_figures_of_host_rules(spark):
    rows = {r.doc_id: r for r in quality_rules(documents(spark)).collect()}
    for i, text in enumerate(texts()):
        text, words = text or "", word_list(text)
        counts = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for at in range(len(words) - 2) if counts[tuple(words[at:at + 3])] > 1 for j in range(at, at + 3)}
        lines = [x for x in text.split("\n") if word_list(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules(documents(spark, [])).count() == 0


def test_repeated_lines_of_letters_and_of_spaces(spark):
    found = ["f\nf\nff\nff", "\f\n\f\n \f\v", "f\n f\nf ", "n\nn\nt\nt\nr"]
    rows = {r.doc_id: r.n_dup_lines for r in quality_rules(documents(spark, found)).collect()}
    assert rows == {0: 2, 1: 0, 2: 0, 3: 2}


def test_hosts_that_mostly_fail_lose_all_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "short" if i % 20 else good, "bad") for i in range(200)] + [(200 + i, good if i % 20 else "short", f"fine{i % 4}") for i in range(200)]
    verdicts = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert not any(verdicts[i].kept for i in range(200))
    assert all(verdicts[i].kept == (i % 20 != 0) for i in range(200, 400))
    assert verdicts[0].host_rate > 0.8 > verdicts[200].host_rate


def test_shards_slots_and_growth(spark, tmp_path):
    docs = documents(spark).union(documents(spark))
    slots = defaultdict(list)
    for r in assign_shards(docs, 4, lots=8).collect():
        text = (texts()[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 4)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(documents(spark, []), 4).count() == 0
    write_shards(documents(spark), str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts())


def test_jump_hash_moves_only_what_the_new_shard_takes():
    keys = np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, 50_000)
    for n in (1, 2, 9, 16):
        before, after = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert set(after[before != after].tolist()) == {n}
        assert abs((before != after).mean() - 1 / (n + 1)) < 0.01


def test_pipeline_stages_on_odd_documents(spark, tmp_path):
    docs = documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, path = docs, os.path.join(tmp_path, str(number))
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert 0 < docs.count()
        if number < 4:
            assert docs.columns == before.columns
            assert docs.count() <= before.count()
    assert "sequence_id" in docs.columns


def test_pipeline_keeps_one_row_of_each_text_where_ids_repeat_or_are_missing(spark, tmp_path):
    a, b, c, d = (prose(i, 120) for i in range(4))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (None, "short"), (3, d), (3, "short")] * 2
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(tmp_path, str(number))
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        left.append(sorted((r.doc_id or 0, r.text) for r in docs.collect()) if number < 4 else docs.where("piece = 0").count())
    assert left[0] == sorted((i or 0, t) for i, t in rows if t != "short")
    assert left[1] == left[2] == left[3] == sorted([(2, a), (1, b), (0, c), (3, d)])
    assert left[4] == 4


def test_pipeline_stages_deduplicate_repeated_rows_by_themselves(spark):
    text = prose(1, 120)
    docs = spark.createDataFrame([(1, text, "en", "host", len(text))] * 3 + [(None, text, "en", "host", len(text))] * 2,
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()] == [(1, text)]


def test_pipeline_keeps_columns_whose_names_it_uses_itself(spark):
    """Made-up extra columns with the names of columns that the stages add."""
    text = prose(1, 120)
    rows = [(1, text, "en", "host", len(text), "a", "b", "c", "d")] * 2 + [(2, prose(2, 120), "en", "host", 1, "a", "b", "c", "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint,"
                                       " row_key string, cut_key string, cut_text string, `dotted.name` string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        for some in (docs, docs.where("doc_id = 2")):
            found = stage(spark, some, "")
            assert found.columns == docs.columns
            assert {tuple(r)[5:] for r in found.collect()} == {("a", "b", "c", "d")}
