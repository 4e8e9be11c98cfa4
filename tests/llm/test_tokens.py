"""Token counts and token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm import token_counts as counting
from tessera.llm.encoding import TextEncoder, cut_words, read_tokenizer
from tessera.llm.seekable import Reader, write
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.session import work_folder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
_PARTS = [" ", "  ", "\n", "\t", "a", "B", "don't", "'s", "\u00e9", "e\u0301", "\u03a3", "<|endoftext|>", "<|startoftext|>", "\x1c", "\u00a0", "\u3000", "\u4e2d", "12", ".", "\x85", "\U0001f642"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    return TextEncoder(read_tokenizer(_path(request.param))), Tokenizer.from_file(_path(request.param))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(read_tokenizer(_path(FILES[1])))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_PARTS), max_size=12).map("".join), max_size=4))
def test_ids_equal_the_library(pair, texts):
    own, library = pair
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == expected


def test_every_common_character_is_split_like_the_library(pair):
    own, library = pair
    texts = [f"a ab{c}b{c}{c}1 {c}x\n{c} 2{c}'s{c}" for c in map(chr, range(0x21, 0x9FA6)) if own.common(c)]
    assert len(texts) > 20_000
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("'''aAstmdrevlSL \n\t.,1\u00b2\u00e9\u00df\u4e2d\u2019", max_size=30), max_size=4))
def test_words_of_common_texts_are_those_of_the_pattern(word_encoder, texts):
    words, rows = cut_words(texts)
    expected = [word_encoder.splitter.findall(t) for t in texts]
    assert [words[a:b].to_pylist() for a, b in zip(rows, rows[1:], strict=False)] == expected
    library = word_encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder.encode(texts)] == [e.ids for e in library]


def test_a_word_is_learned_once_whatever_signs_stand_next_to_it():
    own = TextEncoder(read_tokenizer(_path(FILES[1])))
    own.encode(["Word, word. (word) word! word's"])
    assert set(own.words) == {"word", ",", ".", "(", ")", "!", "'s"}
    assert not own.kept


def test_common_words_need_only_the_model(pair, monkeypatch):
    own, library = TextEncoder(pair[1].to_str()), pair[1]
    whole, seen = own._whole, []
    monkeypatch.setattr(own, "_whole", lambda texts: seen.extend(texts) or whole(texts))
    text = "Some caf\u00e9s, don't they?\nYes: 12 of them \u2014 unseenwordish"
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert seen in ([], ["Some"])  # a text's first word has no space before it


def test_counts_are_cached_and_only_misses_encoded(spark):
    rows = [(1, "a first text"), (2, "a first text"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cache = work_folder(spark, "cache")
    first = counting.token_counts(docs, _path(FILES[0]), cache).collect()
    library = Tokenizer.from_file(_path(FILES[0]))
    assert {r["doc_id"]: r["n_tokens"] for r in first} == {i: len(library.encode(t or "").ids) for i, t in rows}
    assert spark.read.parquet(cache).count() == 2
    more = docs.union(spark.createDataFrame([(5, "another text")], docs.schema))
    assert counting.token_counts(more, _path(FILES[0]), cache).count() == 5
    assert spark.read.parquet(cache).count() == 3
    counting.token_counts(docs, _path(FILES[1]), cache).collect()  # another tokenizer shares nothing
    assert spark.read.parquet(cache).count() == 5


@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.binary(max_size=200)), max_size=8))
def test_seekable_files_give_back_what_was_written(documents):
    file = io.BytesIO()
    assert write(file, documents) == len(documents)
    reader = Reader(file)
    assert list(reader) == documents
    assert [reader.read(i) for i in reversed(range(len(reader)))] == [d for _, d in reversed(documents)]


def test_damaged_frames_are_noticed():
    file = io.BytesIO()
    write(file, [("a", bytes(range(200))), ("b", b"second")])
    raw = bytearray(file.getvalue())
    raw[150] ^= 1
    reader = Reader(io.BytesIO(bytes(raw)))
    with pytest.raises(Exception, match=r"checksum|decompress|Data|error"):
        reader.read(0)
    assert reader.read(1) == b"second"


def test_token_files_hold_all_documents_in_order(spark):
    texts = {i: f"text number {i} " * (i % 7) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    manifest = write_token_files(docs, _path(FILES[1]), work_folder(spark, "files"), 1)
    found = sorted(read_token_files(manifest).collect())
    library, start = Tokenizer.from_file(_path(FILES[1])), 0
    for row, (i, text) in zip(found, sorted(texts.items()), strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_second_run_of_the_query_encodes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, queries.document_token_counts(spark, folder).collect()))
    cache = spark.read.parquet(f"{queries.shared_folder(spark)}/tessera/token-cache")
    known = cache.count()
    assert sorted(map(tuple, queries.document_token_counts(spark, folder).collect())) == first
    assert spark.read.parquet(f"{queries.shared_folder(spark)}/tessera/token-cache").count() == known > 0
