"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import byte_pairs, queries

_PARTS = [" ", "  ", "\n", "\t", "a", "aa", "ab", "B", "don't", "'s", "é", "é", "\x1c", " ", "　", "中", "12", "٣", ".", "\x85", "\U0001f642", "\x00", "tion", "xq"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_every_token_has_its_own_slot(vocabulary):
    slots = vocabulary.hash.slots(byte_pairs._hashes(vocabulary.words))
    assert sorted(slots.tolist()) == list(range(len(vocabulary.words)))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=30), st.lists(st.sampled_from(_PARTS), max_size=20).map("".join)), max_size=4))
def test_ids_equal_the_library(vocabulary, library, texts):
    assert [np.frombuffer(ids, np.int32).tolist() for ids in vocabulary.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_long_words_are_merged_like_short_ones(vocabulary, library):
    for text in ("a" * 50_000, "abcab" * 9_000, " " * 20_000 + "x", "中文" * 5_000):
        assert np.frombuffer(vocabulary.encode([text])[0], np.int32).tolist() == library.encode_ordinary(text)


def test_short_words_are_merged_together(vocabulary):
    rng = np.random.default_rng(5)
    words = [rng.choice(list(b" aeinorst\xc3\xa9"), size).astype(np.uint8).tobytes() for size in rng.integers(1, 33, 3000)]
    assert vocabulary.merge_short(words) == [vocabulary.merge(w) for w in words]
    assert vocabulary.merge_short([]) == []


def test_odd_rows_and_extra_columns(spark, vocabulary, library):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, 6), (3, "", None), (4, "<|endoftext|> " * 3, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = byte_pairs.encode_column(docs, vocabulary)
    found = byte_pairs.decode_column(encoded, vocabulary).collect()
    assert sorted((r.text or "", r.ids, bytes(r.decoded)) for r in found) == sorted((t or "", library.encode_ordinary(t or ""), (t or "").encode()) for _, t, _ in rows)
    assert byte_pairs.decode_column(byte_pairs.encode_column(docs.limit(0), vocabulary), vocabulary).count() == 0
    assert bytes(byte_pairs.decode_column(spark.createDataFrame([(None,)], "ids array<int>"), vocabulary).head().decoded) == b""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables_come_back(spark, data_root, library, name):
    folder = os.path.join(data_root, name)
    found = sorted(map(tuple, queries.document_byte_pairs(spark, folder).collect()), key=str)
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(r.text or "")
        expected.append((r.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert found == sorted(expected, key=str)
