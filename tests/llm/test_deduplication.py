"""Deduplication operators against plain versions of their definitions."""

import hashlib
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.components import connected_components
from marquee.llm.exact_duplicates import exact_duplicates
from marquee.llm.near_duplicates import PLACES, allowed_distance, chunks, near_duplicates, near_signatures
from marquee.llm.repeated_text import intervals, remove_repeated_text
from tests.llm.samples import documents, edited, prose, texts, word_list

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("block_bytes", [16384, 100])
def test_exact_duplicates(spark, block_bytes):
    rows = {r.doc_id: r for r in exact_duplicates(documents(spark), block_bytes=block_bytes).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts()):
        groups[(text or "").translate(LOWER)].append(i)
    assert len(rows) == len(texts())
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def expected_components(found, size, percent):
    sets = []
    for text in found:
        words = [w.translate(LOWER) for w in word_list(text)]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return sets, label


@pytest.mark.parametrize(("size", "percent", "block_docs"), [(3, 85, 500), (5, 80, 500), (3, 85, 7)])
def test_near_duplicates(spark, size, percent, block_docs):
    rows = {r.doc_id: r for r in near_duplicates(documents(spark), size, percent, block_docs=block_docs).collect()}
    sets, label = expected_components(texts(), size, percent)
    assert len(set(label)) < len(label) - 5
    for i in range(len(sets)):
        assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(sets[i]), label[i], label[i] == i)


def test_near_duplicates_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffles()
    near_duplicates(documents(spark), size=3, percent=85)
    deadline = time.time() + 20  # files go shortly after their query
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_no_pair_within_the_distance_escapes_the_chunks(percent):
    distance, rng = allowed_distance(percent), np.random.default_rng(0)
    parts = chunks(distance)
    assert sorted(p for chunk, _ in parts for p in chunk) == list(range(64))
    for _ in range(2000):
        wrong = set(rng.choice(64, distance, replace=False).tolist())
        assert any(len(wrong & set(chunk)) <= loose for chunk, loose in parts)


@pytest.mark.parametrize("block_docs", [500, 20])
def test_only_signatures_within_the_distance_are_linked(spark, block_docs):
    """Made-up signatures: a chain of near ones, and many that share a quarter of their places, as texts with a common notice do."""
    rng, distance = np.random.default_rng(2), allowed_distance(80)
    chain = [rng.integers(0, 1 << 16, PLACES).astype(np.uint16)]
    for _ in range(60):
        chain.append(chain[-1].copy())
        chain[-1][rng.choice(PLACES, distance, replace=False)] = rng.integers(0, 1 << 16, distance)
    notice = rng.integers(0, 1 << 16, PLACES).astype(np.uint16)
    others = rng.integers(0, 1 << 16, (400, PLACES)).astype(np.uint16)
    others[:, :PLACES // 4] = notice[:PLACES // 4]
    rows = [(i, bytearray(s.tobytes())) for i, s in enumerate([*chain, *others])]
    sets = spark.createDataFrame(rows, "id bigint, signature binary")
    links = near_signatures(sets, 80, pa.schema([("a", pa.int64()), ("b", pa.int64())]), block_docs)
    assert dict(connected_components(links).collect()) == dict.fromkeys(range(61), 0)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 300), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 300: 300}


def test_repeated_passages(spark):
    rows = {r.doc_id: r for r in remove_repeated_text(documents(spark), size=50).collect()}
    first = {}
    for i, text in enumerate(texts()):
        words = word_list(text)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    for i, text in enumerate(texts()):
        words = word_list(text)
        covered = {j for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for j in range(at, at + 50)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(covered))
        assert word_list(rows[i].text) == [w for j, w in enumerate(words) if j not in covered]
        assert {j for s in rows[i].spans for j in range(s.begin, s.end)} == covered
        if not covered:
            assert rows[i].text == text


def test_intervals_merge_when_they_touch():
    assert intervals(np.array([0, 5, 30, 3]), 5, 33).tolist() == [[0, 10], [30, 33]]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = prose(5, 80)
    odd = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, edited(text, 1, 1))], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in exact_duplicates(odd).collect()) == [(0, False), (0, True), (1, True), (1, True), (2, True)]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(odd).collect()) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1)]
    removed = sorted((r.doc_id or 0, r.n_removed > 0) for r in remove_repeated_text(odd).where("doc_id is not null").collect())
    assert removed[:2] == [(1, False), (1, False)]
    for operator in (exact_duplicates, near_duplicates, remove_repeated_text):
        assert operator(documents(spark, [])).count() == 0
