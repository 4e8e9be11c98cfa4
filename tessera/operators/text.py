"""Text operators: tokens, term frequencies, term statistics and the inverted index.

All inputs are corpus DataFrames with at least ``doc`` and ``text`` columns
(see ``tessera.sources.corpus``).  The flat ``term, doc, tf`` table is the
scalable form of the index: every later step aggregates it with Spark's
partial (map-side) aggregation, so common words never gather raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import ratio_two_decimals, word_tokens
from tessera.functions.time import utc_day
from tessera.session import Scratch


def tokenize(docs: DataFrame) -> DataFrame:
    """One ``doc, term`` row per token occurrence.

    Lines are lower-cased and split into runs of ASCII letters and digits;
    null, empty and punctuation-only lines give no rows.
    """
    return docs.select("doc", F.explode(word_tokens("text")).alias("term"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``term, doc, tf``: occurrences of each term in each document."""
    return tokenize(docs).groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def term_stats(tf: DataFrame) -> DataFrame:
    """``term, doc_freq, total_freq, avg_freq, avg_text`` from a term-frequency table.

    The mean divides by the documents containing the term, not the corpus
    size; ``avg_text`` is that mean with two decimals, halves rounded up.
    """
    stats = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("tf").cast("long").alias("total_freq"),
    )
    return stats.select(
        "term",
        "doc_freq",
        "total_freq",
        (F.col("total_freq") / F.col("doc_freq")).alias("avg_freq"),
        ratio_two_decimals("total_freq", "doc_freq").alias("avg_text"),
    )


def _sorted_postings() -> F.Column:
    return F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("tf"))))


def posting_lists(tf: DataFrame) -> DataFrame:
    """``term, postings``: each term's (doc, tf) pairs sorted by document name.

    This is the one step that gathers a term's documents into a single row,
    as the index format requires; keep ``tf`` as the form for joins.
    """
    return tf.groupBy("term").agg(_sorted_postings().alias("postings"))


def postings_text(postings: F.Column) -> F.Column:
    """'doc:tf;' for each posting, concatenated."""
    return F.array_join(
        F.transform(postings, lambda p: F.concat(p["doc"], F.lit(":"), p["tf"].cast("string"), F.lit(";"))),
        "",
    )


def index_line(term: F.Column, avg_text: F.Column, postings: F.Column) -> F.Column:
    """An index line: term, two tabs, the mean, a comma and the postings text."""
    return F.concat(term, F.lit("\t\t"), avg_text, F.lit(","), postings)


def inverted_index(docs: DataFrame) -> DataFrame:
    """The whole index, one row per term.

    ``term, doc_freq, total_freq, avg_freq, avg_text, postings, line`` where
    ``postings`` is the text form and ``line`` the output line.  Statistics
    and postings come from a single aggregation over the term-frequency
    table, so the corpus is shuffled twice in all.
    """
    tf = term_frequencies(docs)
    grouped = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("tf").cast("long").alias("total_freq"),
        _sorted_postings().alias("_postings"),
    )
    avg_text = ratio_two_decimals("total_freq", "doc_freq")
    return (
        grouped.withColumn("avg_freq", F.col("total_freq") / F.col("doc_freq"))
        .withColumn("avg_text", avg_text)
        .withColumn("postings", postings_text(F.col("_postings")))
        .withColumn("line", index_line(F.col("term"), F.col("avg_text"), F.col("postings")))
        .select("term", "doc_freq", "total_freq", "avg_freq", "avg_text", "postings", "line")
    )


def document_stats(docs: DataFrame) -> DataFrame:
    """``doc, lines, tokens, terms`` per document, documents without tokens included.

    One scan: every line yields its tokens, or one row with a null term when
    it has none, and is counted once through its first row.  Grouping by
    (doc, term) first spreads a large document over many tasks; the second
    aggregate sees one row per distinct term.
    """
    rows = docs.select("doc", F.posexplode_outer(word_tokens("text")).alias("pos", "term"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    per_term = rows.groupBy("doc", "term").agg(
        F.count("term").alias("tf"), F.sum(first_of_line.cast("long")).alias("lines")
    )
    return per_term.groupBy("doc").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("tf").cast("long").alias("tokens"),
        F.count("term").alias("terms"),
    )


def top_terms_by_doc_freq(stats: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` terms in the most documents: ``rank, term, doc_freq, total_freq``.

    Ties go to the larger total, then the smaller term.  ``orderBy().limit()``
    plans a per-partition top-n, so only n rows per partition are shuffled.
    """
    order = [F.col("doc_freq").desc(), F.col("total_freq").desc(), F.col("term").asc()]
    top = stats.select("term", "doc_freq", "total_freq").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "doc_freq", "total_freq"
    )


def query_terms(spark, words: list[str]) -> list[str]:
    """Distinct tokens of the query words, tokenized exactly like corpus text."""
    if not words:
        return []
    df = spark.createDataFrame([(w,) for w in words], "text string")
    rows = df.select(F.explode(word_tokens("text")).alias("t")).distinct().collect()
    return sorted(r["t"] for r in rows)


def ordered_tokens(spark, words: list[str]) -> list[str]:
    """Tokens of the query words in order, repeats included."""
    if not words:
        return []
    return spark.createDataFrame([(" ".join(words),)], "text string").select(word_tokens("text")).first()[0]


def search_all(tf: DataFrame, terms: list[str]) -> DataFrame:
    """Documents containing every one of ``terms``: ``doc, hits, min_tf``.

    The term filter runs before the shuffle, so only the query terms'
    postings move.
    """
    terms = sorted(set(terms))
    if not terms:
        return tf.sparkSession.createDataFrame([], "doc string, hits bigint, min_tf bigint")
    matched = tf.where(F.col("term").isin(terms)).groupBy("doc").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("tf").cast("long").alias("hits"),
        F.min("tf").cast("long").alias("min_tf"),
    )
    return matched.where(F.col("_n") == len(terms)).select("doc", "hits", "min_tf")


def search_any(tf: DataFrame, terms: list[str]) -> DataFrame:
    """Documents containing at least one of ``terms``: ``doc, matched, hits``.

    ``matched`` counts the distinct query terms found, ``hits`` their total
    occurrences.  Like ``search_all`` the term filter runs before the shuffle.
    """
    terms = sorted(set(terms))
    if not terms:
        return tf.sparkSession.createDataFrame([], "doc string, matched bigint, hits bigint")
    return tf.where(F.col("term").isin(terms)).groupBy("doc").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("tf").cast("long").alias("hits")
    )


def tf_idf(tf: DataFrame) -> DataFrame:
    """``term, doc, tf, doc_freq, tf_idf`` with tf_idf = tf * ln(N / doc_freq).

    N is the number of documents holding at least one token, one number
    computed first.  Document frequencies are written before they are joined
    back on the term, so adaptive execution can split the partition of a term
    found in most documents.
    """
    n_docs = tf.select("doc").distinct().count()
    df = Scratch(tf.sparkSession, "doc-freq").table(tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))
    return tf.join(df, "term").select(
        "term", "doc", "tf", "doc_freq",
        (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("doc_freq"))).alias("tf_idf"),
    )


def daily_term_counts(docs: DataFrame, day_col: str = "written_at") -> DataFrame:
    """Per day: ``day, tokens, terms, top_term, top_count``.

    The top term is the most frequent that day, ties to the smallest term.
    """
    per_term = (
        docs.select(utc_day(day_col).alias("day"), F.explode(word_tokens("text")).alias("term"))
        .groupBy("day", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = per_term.groupBy("day").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("terms"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("term"))).alias("_top"),
    )
    return daily.select(
        "day",
        "tokens",
        "terms",
        F.col("_top.term").alias("top_term"),
        (-F.col("_top.neg")).cast("long").alias("top_count"),
    )
