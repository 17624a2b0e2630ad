"""Encoders, counts and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import pieces
from marquee.llm.packing import best_fit_decreasing, fewest_bins, pack
from marquee.llm.pieces import PieceModel, decode_pieces, encode_pieces
from marquee.llm.queries import tokenizer_file
from marquee.llm.token_counts import count_tokens
from tests.llm.samples import documents, texts


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_pieces_of_random_texts(model, library):
    own, rng = PieceModel(model), random.Random(3)
    bits = ["a", "the", "s", " ", "   ", "\n", ",", ".", "'s", "(", "é", "日本", "\U0001f600", "\t", "<s>", "<0x0A>", "▁", "20", "²", "\x00", "e.g."]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(25)))
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_encoding_and_decoding_documents(spark, model, library):
    rows = {r.doc_id: r for r in decode_pieces(encode_pieces(documents(spark), model), model).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "")
        assert (rows[i].ids, rows[i].decoded) == (ids, library.decode(ids))


@pytest.mark.parametrize("common", [5, 100_000])
def test_token_counts(spark, model, library, common):
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark), model, common=common).collect()}
    assert rows == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts())}


def test_token_counts_of_repeated_rows_and_missing_ids(spark, model, library):
    rows = [(1, "a text"), (1, "a text"), (1, "another"), (None, "x"), (None, None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), model, common=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == sorted((i or 0, len(library.encode(t or ""))) for i, t in rows)


def test_texts_are_split_once_below_the_shuffle(spark, model):
    plan = count_tokens(documents(spark), model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2 and "Join" not in plan


def test_long_lines_without_spaces_are_not_remembered(model, library):
    own = PieceModel(model)
    for i in range(200):
        line = "漢字" * 100 + chr(0x4E00 + i)
        assert own.encode(line) == library.encode(line)
    assert len(own) < 10


def test_parts_that_come_again_stay_remembered(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_PARTS", 10)
    own, found = PieceModel(model), []
    encode = own._ids
    own._ids = lambda part: found.append(part) or encode(part)
    for i in range(100):
        assert own.encode(f"the {i}") == library.encode(f"the {i}")
    assert found.count(" the") == 1 and len(own) + len(own.older) <= 20


def packing_files():
    return tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")


def test_packing_of_endless_white_space(spark):
    found = [" " * 2_000_000 + "end", "\n" * 2_000_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(dict)
    for r in pack(documents(spark, found), *packing_files()).collect():
        pieces[r.doc_id][r.start] = (r.length, r.ids_crc32)
    for i, text in enumerate(found):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert sum(n for n, _ in pieces[i].values()) == len(ids)
        assert all(zlib.crc32(ids[at:at + n].tobytes()) == crc for at, (n, crc) in pieces[i].items())


@pytest.mark.parametrize("part_pieces", [20_000, 15])
def test_packing(spark, part_pieces):
    rows = pack(documents(spark), *packing_files(), 256, part_pieces=part_pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts()):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for number, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert number == 0 or r.length == 256
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 3


def fewest_by_search(lengths, capacity):
    def go(i, loads, best):
        if len(loads) >= best or i == len(lengths):
            return min(best, len(loads))
        for j in range(len(loads)):
            if loads[j] + lengths[i] <= capacity:
                best = go(i + 1, [*loads[:j], loads[j] + lengths[i], *loads[j + 1:]], best)
        return go(i + 1, [*loads, lengths[i]], best)
    return go(0, [], len(lengths) + 1)


def test_bound_never_exceeds_the_best_packing():
    rng = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(rng.integers(4, 30))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 8))
        free = best_fit_decreasing(lengths, capacity)[2]
        assert fewest_bins(lengths, capacity) <= fewest_by_search(lengths.tolist(), capacity) <= len(free)


def test_empty_tables(spark, model):
    none = documents(spark, [])
    assert decode_pieces(encode_pieces(none, model), model).count() == 0
    assert count_tokens(none, model).count() == 0
    assert pack(none, *packing_files()).count() == 0
