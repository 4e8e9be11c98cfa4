"""Text jobs over a folder of tables (``corpus_lines.parquet``).

Each function takes the session and the folder, and returns the job's
result as a DataFrame.  Jobs that write files put them under a fresh folder
below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus_checks, positions, search, sketches, spelling, text
from tessera.plans.tables import spread, table
from tessera.session import Scratch, reliable_checkpoint, work_folder
from tessera.sources import sinks
from tessera.sources.corpus import corpus_from_lines
from tessera.sources.corpus import read_corpus as corpus_rows

# The file that grows by appending lines; its rows all belong to its
# current version.
APPENDED_FILES = ("archive/handbook.txt",)
# Default words of the boolean search.
DEFAULT_SEARCH = ("ka", "lo")
DEFAULT_PHRASE = ("to", "vel")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Non-hidden corpus rows with ``doc``, spread over the cluster."""
    return corpus_from_lines(spread(table(spark, folder, "corpus_lines")))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, doc, text`` for every non-hidden corpus row."""
    return corpus_rows(table(spark, folder, "corpus_lines"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(corpus(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_frequencies(corpus(spark, folder))


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_stats(text.term_frequencies(corpus(spark, folder)))


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    return text.posting_lists(text.term_frequencies(corpus(spark, folder)))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return text.inverted_index(corpus(spark, folder))


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    return text.document_stats(corpus(spark, folder))


def top_terms_by_doc_freq(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return text.top_terms_by_doc_freq(term_stats(spark, folder), n)


def term_search_all(spark: SparkSession, folder: str, words: tuple[str, ...] = DEFAULT_SEARCH) -> DataFrame:
    terms = text.query_terms(spark, list(words))
    return text.search_all(term_frequencies(spark, folder), terms)


def term_search_any(spark: SparkSession, folder: str, words: tuple[str, ...] = DEFAULT_SEARCH) -> DataFrame:
    terms = text.query_terms(spark, list(words))
    return text.search_any(term_frequencies(spark, folder), terms)


def spelling_suggestions(spark: SparkSession, folder: str, words: list[str] | None = None) -> DataFrame:
    """``word, term, distance, total_freq``: terms at most two edits away from each word, by default from every term."""
    asked = None if words is None else spark.createDataFrame([(t,) for t in text.query_terms(spark, words)], "word string")
    return spelling.spelling_suggestions(term_stats(spark, folder).select("term", "total_freq"), asked)


def phrase_search(spark: SparkSession, folder: str, words: tuple[str, ...] = DEFAULT_PHRASE) -> DataFrame:
    """Documents with a line that holds the words in order: ``doc, lines, phrase_lines``."""
    return search.phrase_search(corpus(spark, folder), text.ordered_tokens(spark, list(words)))


def ranked_search(spark: SparkSession, folder: str, words: tuple[str, ...] = DEFAULT_SEARCH, n: int = 20) -> DataFrame:
    """The documents that match the words best: ``rank, doc, score``."""
    docs = corpus(spark, folder)
    return search.ranked_search(text.term_frequencies(docs), text.document_stats(docs), text.query_terms(spark, list(words)), n)


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """The term table is read three times (document count, document
    frequencies, the join), so it is checkpointed once instead of
    tokenizing the corpus for each."""
    return text.tf_idf(reliable_checkpoint(term_frequencies(spark, folder)))


def daily_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.daily_term_counts(corpus(spark, folder))


def inverted_index_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Index the corpus and write one sorted line per term to ``output``.

    The index is computed once and checkpointed; the text lines and the
    returned rows both read that copy.  An existing output folder is an
    error, raised before any work starts.
    """
    output = output or work_folder(spark, "inverted-index")
    _fail_if_exists(spark, output)
    index = reliable_checkpoint(text.inverted_index(corpus(spark, folder)))
    sinks.write_index(index, output)
    return index


def positional_index_job(spark: SparkSession, folder: str, output: str | None = None, block_size: int = positions.BLOCK_SIZE) -> DataFrame:
    """Write where every term stands to ``output``, in blocks of at most ``block_size`` places."""
    output = output or work_folder(spark, "positional-index")
    _fail_if_exists(spark, output)
    positions.positional_index(corpus(spark, folder), block_size).write.parquet(output)
    return spark.read.parquet(output)


def phrase_search_index(spark: SparkSession, index: str, words: tuple[str, ...] = DEFAULT_PHRASE) -> DataFrame:
    """What ``phrase_search`` finds, answered from the positional index at ``index`` alone."""
    return positions.phrase_search_blocks(spark.read.parquet(index), text.ordered_tokens(spark, list(words)))


def inverted_index_latest(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Index of each file's newest version, merged into a stored index by document.

    The stored ``term, doc, tf`` table starts as the index of every file's
    first version; documents with a rewritten file are then replaced by the
    index of their newest versions.
    """
    stored = stored or work_folder(spark, "index-store")
    # Hidden files dropped and copies removed once, for both versions.
    visible = reliable_checkpoint(corpus_checks.visible_rows(spread(table(spark, folder, "corpus_lines"))))
    first = corpus_from_lines(corpus_checks.oldest_versions(visible, deduplicated=True))
    text.term_frequencies(first).write.mode("errorifexists").parquet(stored)
    newest = corpus_from_lines(corpus_checks.newest_versions(visible, APPENDED_FILES, deduplicated=True))
    scratch = Scratch(spark, "index-latest")
    known = scratch.table(first.select("path", "written_at").distinct())
    rewritten = newest.join(known, ["path", "written_at"], "left_anti")
    fresh_docs = scratch.table(rewritten.select("doc").distinct())
    fresh = text.term_frequencies(newest.join(fresh_docs, "doc", "left_semi"))
    merged = corpus_checks.merge_document_index(spark.read.parquet(stored), fresh, fresh_docs)
    merged = reliable_checkpoint(merged)
    return text.term_stats(merged).select("term", "doc_freq", "total_freq", "avg_freq", "avg_text")


def corpus_file_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per-file validation report; hidden-file and null-text rows go to a quarantine table."""
    lines = spread(table(spark, folder, "corpus_lines"))
    quarantine = quarantine or work_folder(spark, "corpus-quarantine")
    corpus_checks.corpus_quarantine(lines).write.mode("errorifexists").parquet(quarantine)
    return corpus_checks.corpus_file_report(lines)


def _fail_if_exists(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        raise FileExistsError(f"output folder already exists: {path}")


# Reference SQL (DuckDB) for the text jobs, over views named like the tables.
CORPUS_SQL = """
with c as (
  select path, line_no, regexp_extract(path, '[^/]*$', 0) as doc, text, written_at
  from corpus_lines
)
select * from c where not (starts_with(doc, '_') or starts_with(doc, '.'))
"""

READ_CORPUS_SQL = f"select path, line_no, doc, text from ({CORPUS_SQL})"

TOKENIZE_SQL = f"""
select doc, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) as term from ({CORPUS_SQL})
"""

TERM_FREQUENCIES_SQL = f"""
select term, doc, count(*)::bigint as tf from ({TOKENIZE_SQL}) group by term, doc
"""

TERM_STATS_SQL = f"""
select term, doc_freq, total_freq, total_freq / doc_freq as avg_freq,
  (h // 100)::varchar || '.' || lpad((h % 100)::varchar, 2, '0') as avg_text
from (
  select term, count(*)::bigint as doc_freq, sum(tf)::bigint as total_freq,
    ((200 * sum(tf) + count(*)) // (2 * count(*)))::bigint as h
  from ({TERM_FREQUENCIES_SQL}) group by term
)
"""

SPELLING_SUGGESTIONS_SQL = f"""
with t as materialized (select term, total_freq from ({TERM_STATS_SQL}))
select a.term as word, b.term, levenshtein(a.term, b.term)::int as distance, b.total_freq
from t a join t b on a.term <> b.term and abs(len(a.term) - len(b.term)) <= 2
where levenshtein(a.term, b.term) <= 2
"""

LATEST_TERM_FREQUENCIES_SQL = """
with v as (
  select path, line_no, written_at, any_value(text) as text
  from corpus_lines
  where not (starts_with(regexp_extract(path, '[^/]*$', 0), '_') or starts_with(regexp_extract(path, '[^/]*$', 0), '.'))
  group by path, line_no, written_at
),
latest as (select path, max(written_at) as newest from v group by path),
kept as (
  select v.path, v.text from v join latest using (path)
  where v.written_at = latest.newest or v.path = 'archive/handbook.txt'
),
tok as (
  select regexp_extract(path, '[^/]*$', 0) as doc, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) as term
  from kept
)
select term, doc, count(*)::bigint as tf from tok group by term, doc
"""

INVERTED_INDEX_LATEST_SQL = f"""
select term, doc_freq, total_freq, total_freq / doc_freq as avg_freq,
  (h // 100)::varchar || '.' || lpad((h % 100)::varchar, 2, '0') as avg_text
from (
  select term, count(*)::bigint as doc_freq, sum(tf)::bigint as total_freq,
    ((200 * sum(tf) + count(*)) // (2 * count(*)))::bigint as h
  from ({LATEST_TERM_FREQUENCIES_SQL}) group by term
)
"""

POSTING_LISTS_SQL = f"""
select term, list(struct_pack(doc := doc, tf := tf) order by doc) as postings
from ({TERM_FREQUENCIES_SQL}) group by term
"""

POSITIONAL_INDEX_SQL = f"""
with l as (
  select path, written_at, line_no, max(text) as text, count(*)::bigint as copies
  from ({CORPUS_SQL}) group by all
),
w as (select *, regexp_extract_all(lower(text), '[a-z0-9]+') as words from l),
t as (select path, written_at, line_no, copies, unnest(words) as term, generate_subscripts(words, 1)::int as position from w),
r as (select *, (row_number() over (partition by term order by path, written_at, line_no, position) - 1) // 1024 as block from t)
select term, block::bigint as block,
  list({{'path': path, 'written_at': written_at, 'line_no': line_no, 'position': position, 'copies': copies}}
    order by path, written_at, line_no, position) as entries
from r group by term, block
"""

DOCUMENT_STATS_SQL = f"""
with l as (select doc, count(*)::bigint as lines from ({CORPUS_SQL}) group by doc),
t as (select doc, sum(tf)::bigint as tokens, count(*)::bigint as terms from ({TERM_FREQUENCIES_SQL}) group by doc)
select l.doc, lines, coalesce(tokens, 0)::bigint as tokens, coalesce(terms, 0)::bigint as terms
from l left join t using (doc)
"""

TOP_TERMS_BY_DOC_FREQ_SQL = f"""
select * from (
  select row_number() over (order by doc_freq desc, total_freq desc, term) :: int as rank,
    term, doc_freq, total_freq
  from ({TERM_STATS_SQL})
) where rank <= 100
"""

TERM_SEARCH_ALL_SQL = f"""
select doc, sum(tf)::bigint as hits, min(tf)::bigint as min_tf
from ({TERM_FREQUENCIES_SQL}) where term in ('ka', 'lo')
group by doc having count(*) = 2
"""

TERM_SEARCH_ANY_SQL = f"""
select doc, count(*)::bigint as matched, sum(tf)::bigint as hits
from ({TERM_FREQUENCIES_SQL}) where term in ('ka', 'lo')
group by doc
"""

PHRASE_SEARCH_SQL = f"""
with l as (
  select doc, ' ' || array_to_string(regexp_extract_all(lower(text), '[a-z0-9]+'), ' ') || ' ' as line from ({CORPUS_SQL})
)
select doc, count(*)::bigint as lines, sum(contains(line, ' to vel ')::int)::bigint as phrase_lines
from l where regexp_matches(line, ' to (.* )?vel ') group by doc
"""

RANKED_SEARCH_SQL = f"""
with tf as (select * from ({TERM_FREQUENCIES_SQL}) where term in ('ka', 'lo')),
d as ({DOCUMENT_STATS_SQL}),
a as (select count(*) as n, avg(tokens) as mean from d),
f as (select term, count(*) as df from tf group by term),
s as (
  select doc, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * tokens / mean))) as score
  from tf join f using (term) join d using (doc) cross join a group by doc
)
select * from (select (row_number() over (order by score desc, doc))::int as rank, doc, score from s) where rank <= 20
"""

TF_IDF_SQL = f"""
with tf as ({TERM_FREQUENCIES_SQL}),
n as (select count(distinct doc) as n from tf),
d as (select term, count(*)::bigint as doc_freq from tf group by term)
select term, doc, tf, doc_freq, tf * ln(n.n / doc_freq) as tf_idf
from tf join d using (term) cross join n
"""

DAILY_TERM_COUNTS_SQL = f"""
with tok as (
  select (written_at at time zone 'UTC')::date as day,
    unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) as term
  from ({CORPUS_SQL})
), per as (select day, term, count(*) as n from tok group by day, term)
select day, sum(n)::bigint as tokens, count(*)::bigint as terms,
  arg_min(term, struct_pack(a := -n, b := term)) as top_term, max(n)::bigint as top_count
from per group by day
"""

INVERTED_INDEX_JOB_SQL = f"""
with s as ({TERM_STATS_SQL}),
p as (
  select term, string_agg(doc || ':' || tf::varchar || ';', '' order by doc) as postings
  from ({TERM_FREQUENCIES_SQL}) group by term
)
select s.term, doc_freq, total_freq, avg_freq, avg_text, postings,
  s.term || chr(9) || chr(9) || avg_text || ',' || postings as line
from s join p using (term)
"""

CORPUS_FILE_REPORT_SQL = """
with r as (
  select path, line_no, written_at, count(*) as c,
    max(case when text is null or len(regexp_extract_all(lower(text), '[a-z0-9]+')) = 0 then 1 else 0 end) as e
  from corpus_lines group by path, line_no, written_at
), p as (
  select path, count(distinct written_at)::bigint as versions, sum(c)::bigint as rows,
    sum(c - 1)::bigint as repeated_rows, sum(c * e)::bigint as empty_lines,
    regexp_extract(path, '[^/]*$', 0) as doc
  from r group by path
)
select path, doc, (starts_with(doc, '_') or starts_with(doc, '.')) as hidden, versions, rows,
  repeated_rows, empty_lines, count(*) over (partition by doc) > 1 as shared_name
from p
"""


# ---------------------------------------------------------- approximate


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """``terms_estimate, tokens``: HyperLogLog++ estimate of the distinct terms and the exact token count.

    With a relative standard deviation of 1% the estimate stays within 3%
    with high probability, using a fixed-size sketch per task.
    """
    tokens = text.tokenize(corpus(spark, folder))
    return tokens.agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("terms_estimate"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``q, length``: approximate quartiles and 99th percentile of document length in tokens."""
    lengths = text.document_stats(corpus(spark, folder)).select("tokens")
    est = sketches.approx_quantiles(lengths, "tokens", [0.25, 0.5, 0.75, 0.99], value_name="length")
    return est.select("q", F.col("length").cast("long").alias("length"))


def approx_top_terms(spark: SparkSession, folder: str, share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """``term, count_estimate``: terms above ``share`` of all tokens, from a mergeable sketch."""
    tokens = text.tokenize(corpus(spark, folder)).select("term")
    return sketches.heavy_hitters(tokens, "term", share, slack)
