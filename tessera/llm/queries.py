"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, conversations, decontamination, licences, mixing, near_duplicates, periodic_runs, quality, secrets, token_counts, token_files, toxicity, url_filter
from tessera.llm.storage import stored
from tessera.plans.tables import spread, table
from tessera.session import shared_folder, work_folder

OVER_LIMIT = 512
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
END_ID = 1
TOXIC_SCORE = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "documents"))


def held_out(key: str = "doc_id") -> F.Column:
    """A third of all documents, whose labels no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the folder's toxicity labels, without the held-out ones."""
    labels = table(spark, folder, "labels").where(~held_out())
    return toxicity.train(_documents(spark, folder), labels)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark passage, one row per passage."""
    found = decontamination.benchmark_overlaps(_documents(spark, folder), table(spark, folder, "benchmark"))
    return found.drop("content").withColumnRenamed("item", "item_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and where it is toxic."""
    found = toxicity.toxicity_scores(_documents(spark, folder), toxicity_model(spark, folder))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), spans.alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence.

    All runs under one shared folder keep one cache, so a text is encoded once.
    """
    cache = f"{shared_folder(spark)}/tessera/token-cache"
    counts = token_counts.token_counts(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > OVER_LIMIT)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix that smooths the shares of the sources."""
    return mixing.mix_sources(_documents(spark, folder))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    found = licences.licence_scan(_documents(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, as counts and span lists."""
    found = secrets.secret_scan(_documents(spark, folder))
    fixed = F.filter("secrets", lambda s: s["kind"] != "credential")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages their urls let through."""
    found = url_filter.url_filter(spread(table(spark, folder, "pages").select("page_id", "url")), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents by id, read back as one row per document."""
    manifest = token_files.write_token_files(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), work_folder(spark, "token-files"), END_ID)
    return token_files.read_token_files(manifest).withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return quality.quality_verdicts(_documents(spark, folder))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    vocabulary = byte_pairs.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_column(_documents(spark, folder).select("doc_id", "text"), vocabulary)
    decoded = byte_pairs.decode_column(encoded, vocabulary)
    ids = F.array_join("ids", ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    # Periods are compared as fractions, so that no rounding makes or breaks a tie.
    best = F.expr("""try_element_at(array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN sign(b.length * a.period - a.length * b.period)
        WHEN a.start <> b.start THEN sign(a.start - b.start)
        ELSE sign(a.period - b.period) END :: int), 1)""")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repair_report(turns: DataFrame, names: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each of the conversations ``names``, also those without turns."""
    plans = stored(conversations.repair_plans(turns), "repair-plans")
    digests = conversations.repaired_digests(turns, plans).withColumnRenamed("conv_id", "id")
    found = plans.withColumnRenamed("conv_id", "plan_id")
    report = names.join(found, names["conv_id"].eqNullSafe(F.col("plan_id")), "left").join(digests, names["conv_id"].eqNullSafe(F.col("id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(names["conv_id"], *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
