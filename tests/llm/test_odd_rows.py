"""Every operator and pipeline stage on odd rows: nulls, repeats, very long texts, name clashes, no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, licences, mixing, near_duplicates, quality, secrets, token_counts, token_files, toxicity, url_filter
from tessera.session import work_folder

PLAIN = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, PLAIN, "en", "a", 10),
    (1, PLAIN, "en", "a", 10),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (None, PLAIN + " thirteen", "en", None, 1),
    (None, None, None, None, None),
    (4, " \n\t ", "en", "a", 4),
    (5, "lorem ipsum " * 60_000, "la", "b", 5),
    (6, "\U0001f642 caf\u00e9 \u4e2d\u6587 " + PLAIN, "en", "b", 6),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = [(1, PLAIN), (1, PLAIN), (2, None), (None, "short text")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

OPERATORS = {
    "decontamination": lambda spark, docs: decontamination.benchmark_overlaps(docs, spark.createDataFrame(BENCHMARK, "item_id long, text string")),
    "token counts": lambda spark, docs: token_counts.token_counts(docs, TOKENIZER, work_folder(spark, "cache")),
    "mixing": lambda spark, docs: mixing.mix_sources(docs),
    "toxicity": lambda spark, docs: toxicity.toxicity_scores(docs, toxicity.ToxicityModel()),
    "licences": lambda spark, docs: licences.licence_scan(docs),
    "secrets": lambda spark, docs: secrets.secret_scan(docs),
    "urls": lambda spark, docs: url_filter.url_filter(docs, [("block", "net", "/")], key="doc_id", url="text"),
    "token files": lambda spark, docs: token_files.read_token_files(token_files.write_token_files(docs, TOKENIZER, work_folder(spark, "files"), 1)),
    "near copies": lambda spark, docs: near_duplicates.near_duplicate_groups(docs),
    "quality": lambda spark, docs: quality.quality_verdicts(docs),
}
ONE_ROW_EACH = {"token counts", "toxicity", "licences", "secrets", "urls", "token files", "near copies", "quality"}


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with further columns named like the operators' own."""
    clashes = ("id", "key", "n", "score", "copy", "found", "hash", "component", "distance", "place")
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("other") for c in clashes})


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_place(spark, docs, name):
    found = OPERATORS[name](spark, docs).collect()
    if name in ONE_ROW_EACH:
        assert len(found) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, docs, name):
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


def test_defined_results_of_odd_rows(spark, docs):
    found = OPERATORS["decontamination"](spark, docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_matched"]) for r in found) == [(0, 12), (1, 12), (6, 12)]

    groups = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in OPERATORS["near copies"](spark, docs).collect()}
    assert {(1, 8, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 2, 5), (None, 0, None)} <= groups

    mixed = OPERATORS["mixing"](spark, docs)
    assert mixed.columns == docs.columns

    kept = {r["doc_id"]: r for r in OPERATORS["quality"](spark, docs).collect()}
    assert (kept[2]["n_words"], kept[2]["base_failed"], kept[2]["kept"]) == (0, True, False)
    assert (kept[5]["n_words"], kept[5]["n_repeat_words"], kept[5]["base_failed"]) == (120_000, 120_000, True)


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        path = str(tmp_path / f"tables{len(rows)}")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
        labels = [(1, 1, 0), (2, None, None), (77, 0, 1)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        return path

    return write


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_every_stage_takes_odd_rows(spark, folder, rows):
    path = folder(rows)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        assert (out.count() > 0) <= bool(rows)


def test_pipeline_runs_from_end_to_end(spark, folder):
    tokens = corpus_pipeline.run(spark, folder(ROWS)).collect()
    found = {r["doc_id"] for r in tokens}
    assert not found & {1, 6}  # they hold a benchmark passage


def test_a_stage_on_its_own_hands_over_small_batches(spark, monkeypatch):
    usual, seen = spark.conf.get(corpus_pipeline.BATCH_BYTES), []

    def noted(docs, *_):
        seen.append(spark.conf.get(corpus_pipeline.BATCH_BYTES))
        return docs

    monkeypatch.setattr(corpus_pipeline.near_duplicates, "drop_near_duplicates", noted)
    dict(corpus_pipeline.STAGES)["near copies"](spark, spark.range(3), "")
    assert seen == ["4m"]
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == usual
