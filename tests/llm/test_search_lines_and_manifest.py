"""Lexical search, common lines and the digest tree against plain versions of their definitions."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marquee.llm.lexical_search import rank_documents, search_bucket
from marquee.llm.manifest import verify_rows
from marquee.llm.repeated_lines import remove_repeated_lines
from tests.llm.samples import documents, prose, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- search ---------------------------------------------------------------------

def term_list(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_by_definition(found, queries, k):
    docs = [Counter(term_list(t)) for t in found]
    n_docs, total = sum(map(bool, docs)), sum(c.total() for c in docs)
    held = Counter(t for c in docs for t in c)
    out = []
    for query, text in enumerate(queries):
        scores = []
        for i, counts in enumerate(docs):
            length = 75 + 25 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length))
                        for t in term_list(text) if counts[t])
            scores += [(-score, i)] if score else []
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


QUERIES = [prose(1, 12), prose(2, 40) + " W3 w3 w3", "Ünï ünï code", None, "", "?!", "nowhere", "one TWO words", prose(99, 5, 10**6)]


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_search(spark, block_bytes):
    items = spark.createDataFrame(list(enumerate(QUERIES)), "item_id bigint, text string")
    rows = rank_documents(documents(spark), items, k=7, block_bytes=block_bytes).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rows) == best_by_definition(texts(), QUERIES, 7)


def test_search_bucket_leaves_out_only_documents_below_the_score():
    rng = np.random.default_rng(4)
    for _ in range(300):
        vectors = rng.integers(0, 50, (30, 12)) * (rng.random((30, 12)) < 0.4)
        owners, found = np.nonzero(vectors)
        order = np.argsort(found, kind="stable")
        query = {int(t): int(rng.integers(1, 4)) for t in rng.choice(12, 5, replace=False)}
        scores = sum(n * vectors[:, t] for t, n in query.items())
        least = int(rng.integers(0, scores.max() + 2))
        kept, exact = search_bucket(vectors[owners, found][order], owners[order], np.searchsorted(found[order], np.arange(13)),
                                    float(np.sqrt((vectors**2).sum(1)).max()), 30, query, least)
        assert kept.tolist() == np.flatnonzero(scores >= max(least, 1)).tolist()
        assert exact.tolist() == scores[kept].tolist()


def test_search_with_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "a b"), (5, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "A"), (7, "A"), (None, "b")], "item_id bigint, text string")
    rows = sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rank_documents(docs, items, k=4).collect())
    ids = [1, 2, 2, None]
    assert rows == sorted([(0, n, i) for n, i in enumerate(ids, 1)] + 2 * [(7, n, i) for n, i in enumerate(ids, 1)], key=lambda r: r[:2])
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


# --- lines ------------------------------------------------------------------------

NOTICE = "This is an invented notice under every page É"


def with_notices():
    found = texts() + [f"page {i}\n \t{NOTICE if i % 2 else NOTICE.upper()}\r\n{prose(i, 3)}" for i in range(9)]
    found += [f"{NOTICE}\n{NOTICE}", "\n", "É" * 40, " " + NOTICE]
    found += ["x" * 39 + "\nkept"] * 6 + [f"{'y' * 40}\n{i}" for i in range(4)] + [f"{'z' * 40}\n{i}" for i in range(5)]
    return found + [f"a\n{'É' * 40}" for _ in range(4)]


def lines_by_definition(found, min_docs):
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (t or "").split("\n")] for t in found]
    holders = defaultdict(set)
    for i, own in enumerate(keys):
        for key in own:
            holders[key].add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= min_docs}
    return [[line for line, k in zip((t or "").split("\n"), own, strict=True) if gone.get(k, i) == i] for i, (t, own) in enumerate(zip(found, keys, strict=True))]


@pytest.mark.parametrize("batches", [1, 4, 11])
def test_common_lines(spark, batches):
    found = with_notices()
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, found), batches=batches).collect()}
    expected = lines_by_definition(found, 5)
    assert sum(len(kept) <= (t or "").count("\n") for t, kept in zip(found, expected, strict=True)) > 15
    for i, text in enumerate(found):
        n = (text or "").count("\n") + 1
        assert (rows[i].n_lines, rows[i].n_dropped) == (n, n - len(expected[i]))
        assert rows[i].text == (None if text is None else "\n".join(expected[i]))


def test_common_lines_with_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, NOTICE), (1, NOTICE), (2, NOTICE), (2, NOTICE), (None, NOTICE), (None, None)], "doc_id bigint, text string")
    rows = sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in remove_repeated_lines(docs).collect())
    assert rows == [(0, 1, 0), (0, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 0), (2, 1, 0)]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


# --- digest tree ------------------------------------------------------------------

def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def proofs_by_definition(rows):
    """For rows (id, source, lang, n_chars, text, received text): the expected columns by id."""
    def leaf(*values):
        return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = defaultdict(list)
    for row in sorted(rows):
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in sources[s]]) for s in order}
    table = tree([trees[s][-1][0] for s in order])
    out = {}
    for number, source in enumerate(order):
        for place, row in enumerate(sources[source]):
            node, others = leaf(*row[:4], row[5]), []
            for levels, at in ((trees[source], place), (table, number)):
                for nodes in levels[:-1]:
                    first = at - at % 3
                    others += nodes[first:at] + nodes[at + 1:first + 3]
                    node, at = joined(*nodes[first:at], node, *nodes[at + 1:first + 3]), at // 3
            root = table[-1][0]
            out[row[0]] = (trees[source][0][place], trees[source][-1][0], root, joined(*others), node, node == root)
    return out


def test_proofs_of_all_rows(spark):
    # Made-up texts that arrive altered in every seventh row; one source fills three tiers of blocks.
    rows = [(i, None if i % 997 == 0 else f"é{i % 50}" if i % 40 == 0 else "large", None if i % 3 else "xx", i, f"text {i}",
             f"changed {i}" if i % 7 == 0 else f"text {i}") for i in range(62_000)] + [(70_000, "Z", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, other string")
    found = {r[0]: tuple(r)[1:] for r in verify_rows(docs, {"text": "other"}).collect()}
    assert found == proofs_by_definition(rows)
    assert sum(not r[-1] for r in found.values()) == sum(i % 7 == 0 for i in range(62_000))


def test_proofs_with_repeated_rows_null_ids_one_row_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a", "t"), (1, None, "a", "t"), (None, None, None, None), (None, "s", "b", "u")], "doc_id bigint, source string, size string, text string")
    rows = verify_rows(docs, columns=("source", "text")).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    (one,) = verify_rows(docs.where("source = 's'"), columns=("source", "text")).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root == joined("-", "1:s", "1:u") and one.proof_sha256 == joined()
    assert verify_rows(documents(spark, [])).count() == 0
