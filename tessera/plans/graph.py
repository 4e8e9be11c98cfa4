"""Graph jobs over a folder of tables (``links.parquet``, ``edge_lines.parquet``).

``links`` holds directed links already split into columns; ``edge_lines``
holds raw lines of edge files: directed ``src, dst`` files under 'edges/'
and undirected ``low<TAB>high`` files under 'mutual/'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import communities, components, graph, influence, reachability, sketches
from tessera.plans.tables import table
from tessera.session import reliable_checkpoint, work_folder
from tessera.sources import edges as edge_sources
from tessera.sources import sinks


def links(spark: SparkSession, folder: str) -> DataFrame:
    """Links with a known head; ids as stored (no trimming)."""
    return graph.drop_null_ends(table(spark, folder, "links"))


def mutual(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_edges(links(spark, folder))


def mutual_once(spark: SparkSession, folder: str) -> DataFrame:
    """The mutual pairs, computed once and checkpointed for jobs that read them more than once.

    The triangle enumeration reads the pairs for the degrees and again for
    the oriented edges; Spark does not recognise the two aggregations of the
    links as one, so without this the links would be scanned and shuffled
    twice.  The pairs are far fewer than the links.
    """
    return reliable_checkpoint(mutual(spark, folder))


def reciprocal_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocal_edges(links(spark, folder))


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.canonical_edges(links(spark, folder))


def mutual_edges(spark: SparkSession, folder: str) -> DataFrame:
    return mutual(spark, folder)


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency(links(spark, folder))


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_paths(mutual_once(spark, folder))


def triangles(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triangles(mutual_once(spark, folder))


def mutual_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return graph.count_triangles(mutual_once(spark, folder))


def triangles_per_node(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triangles_per_node(mutual_once(spark, folder))


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return graph.clustering_coefficient(triangles_per_node(spark, folder))


def mutual_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_distribution(graph.mutual_degrees(mutual(spark, folder)))


def mutual_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.connected_components(mutual(spark, folder))


def component_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of the mutual graph per connected component, to see which communities are dense."""
    m = mutual_once(spark, folder)
    return graph.component_triangles(graph.triangles_per_node(m), components.connected_components(m))


def reciprocity_by_node(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocity_by_node(links(spark, folder))


def one_way_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.one_way_edges(links(spark, folder), "created_at")


def top_followed_nodes(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return graph.top_followed(links(spark, folder), n)


def graph_hub_report(spark: SparkSession, folder: str, threshold: int = 1000) -> DataFrame:
    return graph.hub_report(links(spark, folder), threshold)


def mutual_links_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_links_per_day(links(spark, folder), "created_at")


def late_link_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return graph.late_arrivals(table(spark, folder, "links"))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_triangle_count(mutual_once(spark, folder))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """``node, component, size``: groups of nodes that can all reach each other along links."""
    return reachability.strong_components(links(spark, folder))


def hop_distances(spark: SparkSession, folder: str, sources: list[str] | None = None) -> DataFrame:
    """``source, node, hops``: how many links away every node is from the sources, by default the most followed nodes."""
    if sources is None:
        chosen = top_followed_nodes(spark, folder).select(F.col("node").alias("source"))
    else:
        chosen = spark.createDataFrame([(s,) for s in sources], "source string")
    return reachability.hop_distances(links(spark, folder), chosen)


def link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """``node, rank``: influence of every node of the directed link graph."""
    return influence.pagerank(links(spark, folder))


def mutual_truss(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst, truss``: how strongly triangles hold each mutual pair in place."""
    return communities.truss_numbers(mutual(spark, folder))


def partner_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """``node, rank, suggested, common``: new contacts by shared mutual partners."""
    return communities.partner_suggestions(mutual(spark, folder))


# ----------------------------------------------------------- file jobs


def read_directed_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edge_sources.read_directed_edges(table(spark, folder, "edge_lines"))


def read_undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edge_sources.read_undirected_edges(table(spark, folder, "edge_lines"))


def edge_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return edge_sources.edge_file_report(table(spark, folder, "edge_lines"))


def edge_line_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate directed edge lines: usable edges to ``output/edges``, the rest to ``output/quarantine``.

    The checked lines are checkpointed once and both tables are written from
    that copy; the returned rows are the quarantined lines.
    """
    output = output or work_folder(spark, "edge-check")
    rows = table(spark, folder, "edge_lines").where(F.col("path").startswith("edges/"))
    checked = reliable_checkpoint(edge_sources.check_edge_lines(rows))
    good = edge_sources.parse_edge_lines(checked.where(F.col("reason").isNull()).drop("fields", "reason"))
    good.select("path", "line_no", "src", "dst").write.mode("errorifexists").parquet(f"{output}/edges")
    bad = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "fields", "reason")
    bad.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return bad


def mutual_graph_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mutual pairs of the directed edge files, written as ``low<TAB>high`` lines.

    Pairs are computed once (checkpointed); an existing output folder fails
    the job before any work.
    """
    output = output or work_folder(spark, "mutual-graph")
    _fail_if_exists(spark, output)
    directed = edge_sources.read_directed_edges(table(spark, folder, "edge_lines"))
    pairs = reliable_checkpoint(graph.mutual_edges(directed))
    sinks.write_edges(pairs, output)
    return pairs.withColumn("line", sinks.edge_line(F.col("src"), F.col("dst")))


def mutual_triangle_count_job(spark: SparkSession, folder: str, output: str | None = None,
                              intermediate: str | None = None) -> DataFrame:
    """Triangle total of the directed edge files' mutual graph, written as one labelled line.

    With ``intermediate`` the mutual pairs are also written there as text.
    """
    output = output or work_folder(spark, "triangle-total")
    _fail_if_exists(spark, output)
    directed = edge_sources.read_directed_edges(table(spark, folder, "edge_lines"))
    pairs = reliable_checkpoint(graph.mutual_edges(directed))
    if intermediate:
        sinks.write_edges(pairs, intermediate)
    total = reliable_checkpoint(graph.count_triangles(pairs))
    sinks.write_triangle_total(total, output)
    return total.withColumn("line", sinks.triangle_total_line(F.col("triangles")))


def mutual_triangle_count_with_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle total of the directed edge files when self-loops are kept as pairs (a, a)."""
    directed = edge_sources.read_directed_edges(table(spark, folder, "edge_lines"))
    pairs, loops = graph.mutual_and_loops(reliable_checkpoint(graph.pairs_with_loops(directed)))
    return graph.count_triangles_with_loops(pairs, loops)


def directed_triangle_count_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Transitive triples of the undirected tab files, links taken exactly as written."""
    output = output or work_folder(spark, "directed-triangle-total")
    _fail_if_exists(spark, output)
    undirected = edge_sources.read_undirected_edges(table(spark, folder, "edge_lines"))
    # The count reads the links for the pair table, the loops and the
    # per-node sums; parse and deduplicate the lines once.
    links = reliable_checkpoint(undirected.select("src", "dst").distinct())
    total = reliable_checkpoint(graph.count_transitive_triples(links))
    sinks.write_triangle_total(total, output)
    return total.withColumn("line", sinks.triangle_total_line(F.col("triangles")))


def _fail_if_exists(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        raise FileExistsError(f"output folder already exists: {path}")


# Reference SQL (DuckDB) for the graph jobs, over views named like the tables.
LINKS_SQL = "select src, dst, created_at from links where dst is not null"

PAIRS_SQL = f"""
select least(src, dst) as lo, greatest(src, dst) as hi,
  bool_or(src < dst) as fwd, bool_or(src > dst) as bwd,
  count(*) filter (where src < dst) as fwd_rows, count(*) filter (where src > dst) as bwd_rows,
  min(created_at) filter (where src < dst) as fwd_first, min(created_at) filter (where src > dst) as bwd_first
from ({LINKS_SQL}) where src <> dst group by 1, 2
"""

MUTUAL_EDGES_SQL = f"select lo as src, hi as dst from ({PAIRS_SQL}) where fwd and bwd"

RECIPROCAL_EDGES_SQL = f"""
select distinct a.src, a.dst from ({LINKS_SQL}) a join ({LINKS_SQL}) b on a.src = b.dst and a.dst = b.src
"""

CANONICAL_EDGES_SQL = f"""
select distinct least(src, dst) as src, greatest(src, dst) as dst from ({LINKS_SQL}) where src <> dst
"""

ADJACENCY_SQL = f"""
select src as node, list(distinct dst order by dst) as neighbors, count(distinct dst)::bigint as out_degree
from ({LINKS_SQL}) group by src
"""

TWO_HOP_PATHS_SQL = f"""
with m as ({MUTUAL_EDGES_SQL})
select x.src as a, x.dst as b, y.dst as c from m x join m y on x.dst = y.src
"""

TRIANGLES_SQL = f"""
with m as ({MUTUAL_EDGES_SQL})
select x.src as a, x.dst as b, y.dst as c from m x join m y on x.dst = y.src
join m z on z.src = x.src and z.dst = y.dst
"""

MUTUAL_TRIANGLE_COUNT_SQL = f"select count(*)::bigint as triangles from ({TRIANGLES_SQL})"

MUTUAL_DEGREES_SQL = f"""
select node, count(*)::bigint as degree from (
  select src as node from ({MUTUAL_EDGES_SQL}) union all select dst from ({MUTUAL_EDGES_SQL})
) group by node
"""

TRIANGLES_PER_NODE_SQL = f"""
with t as ({TRIANGLES_SQL}),
per as (select node, count(*) as n from (select a as node from t union all select b from t union all select c from t) group by node)
select d.node, d.degree, coalesce(per.n, 0)::bigint as triangles
from ({MUTUAL_DEGREES_SQL}) d left join per using (node)
"""

CLUSTERING_COEFFICIENT_SQL = f"""
with c as (
  select node, 2.0 * triangles / (degree * (degree - 1)) as coefficient
  from ({TRIANGLES_PER_NODE_SQL}) where degree >= 2
)
select node, coefficient, avg(coefficient) over () as average from c
"""

MUTUAL_DEGREE_DISTRIBUTION_SQL = f"""
select degree, count(*)::bigint as nodes from ({MUTUAL_DEGREES_SQL}) group by degree
"""

RECIPROCITY_BY_NODE_SQL = f"""
with d as (select distinct src, dst from ({LINKS_SQL}) where src <> dst)
select d.src as node, count(*)::bigint as out_links, count(r.src)::bigint as answered,
  count(r.src) / count(*) as ratio
from d left join d r on r.src = d.dst and r.dst = d.src group by d.src
"""

ONE_WAY_EDGES_SQL = f"""
with d as (select src, dst, min(created_at) as first_at, count(*)::bigint as copies
           from ({LINKS_SQL}) where src <> dst group by src, dst)
select d.* from d where not exists (select 1 from d r where r.src = d.dst and r.dst = d.src)
"""

TOP_FOLLOWED_NODES_SQL = f"""
with i as (select dst as node, count(distinct src)::bigint as in_degree from ({LINKS_SQL}) where src <> dst group by dst),
r as (select row_number() over (order by in_degree desc, node) :: int as rank, node, in_degree from i)
select rank, r.node, in_degree, coalesce(m.degree, 0)::bigint as mutual
from r left join ({MUTUAL_DEGREES_SQL}) m using (node) where rank <= 20
"""

GRAPH_HUB_REPORT_SQL = f"""
with d as (select distinct src, dst from ({LINKS_SQL}) where src <> dst),
o as (select src as node, count(*)::bigint as out_degree from d group by src),
i as (select dst as node, count(*)::bigint as in_degree from d group by dst),
n as (select coalesce(o.node, i.node) as node, coalesce(out_degree, 0)::bigint as out_degree,
        coalesce(in_degree, 0)::bigint as in_degree from o full join i using (node))
select n.node, out_degree, in_degree, coalesce(m.degree, 0)::bigint as mutual
from n left join ({MUTUAL_DEGREES_SQL}) m using (node)
where out_degree >= 1000 or in_degree >= 1000
"""

MUTUAL_LINKS_PER_DAY_SQL = f"""
select (greatest(fwd_first, bwd_first) at time zone 'UTC')::date as day, count(*)::bigint as pairs
from ({PAIRS_SQL}) where fwd and bwd group by 1
"""

LATE_LINK_ARRIVALS_SQL = """
select (created_at at time zone 'UTC')::date as day, count(*)::bigint as rows,
  count(*) filter (where loaded_at - created_at > interval 1 hour)::bigint as late,
  max((epoch_us(loaded_at) - epoch_us(created_at)) // 1000000)::bigint as max_delay_s
from links group by 1
"""

MUTUAL_COMPONENTS_SQL = f"""
with recursive m as ({MUTUAL_EDGES_SQL}),
e as (select src as a, dst as b from m union select dst, src from m),
reach(node, other) as (
  select a, a from e union select a, b from e
  union select r.node, e.b from reach r join e on e.a = r.other
),
c as (select node, min(other) as component from reach group by node)
select node, component, count(*) over (partition by component)::bigint as size from c
"""

PARTNER_SUGGESTIONS_SQL = f"""
with m as ({MUTUAL_EDGES_SQL}),
e as (select src as a, dst as b from m union all select dst, src from m),
c as (
  select x.a as node, y.b as suggested, count(*)::bigint as common from e x join e y on x.b = y.a and x.a <> y.b
  where not exists (select 1 from e z where z.a = x.a and z.b = y.b) group by 1, 2
),
r as (select node, (row_number() over (partition by node order by common desc, suggested))::int as rank, suggested, common from c)
select * from r where rank <= 10
"""

DIRECTED_EDGES_SQL = """
with l as (
  select path, line_no, string_split(regexp_replace(line, '(, )+$', ''), ', ') as f
  from edge_lines where starts_with(path, 'edges/')
)
select path, line_no, f[1] as src, f[2] as dst from l where len(f) = 2
"""

UNDIRECTED_EDGES_SQL = """
with l as (
  select path, line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) as f
  from edge_lines where starts_with(path, 'mutual/')
)
select path, line_no, f[1] as src, f[2] as dst from l where len(f) = 2
"""

FILE_MUTUAL_SQL = f"""
select least(src, dst) as src, greatest(src, dst) as dst from ({DIRECTED_EDGES_SQL})
where src <> dst group by 1, 2 having bool_or(src < dst) and bool_or(src > dst)
"""

MUTUAL_GRAPH_JOB_SQL = f"select src, dst, src || chr(9) || dst as line from ({FILE_MUTUAL_SQL})"

MUTUAL_TRIANGLE_COUNT_JOB_SQL = f"""
with m as ({FILE_MUTUAL_SQL}),
t as (select count(*)::bigint as n from m x join m y on x.dst = y.src join m z on z.src = x.src and z.dst = y.dst)
select n as triangles, 'a->b and b->a then a-b: TriangleSum = ' || chr(9) || n::varchar as line from t
"""

MUTUAL_TRIANGLE_COUNT_WITH_LOOPS_SQL = f"""
with e as (
  select src as lo, dst as hi from ({FILE_MUTUAL_SQL})
  union select distinct src, dst from ({DIRECTED_EDGES_SQL}) where src = dst
)
select count(*)::bigint as triangles from e x join e y on x.hi = y.lo join e z on z.lo = x.lo and z.hi = y.hi
"""

DIRECTED_TRIANGLE_COUNT_JOB_SQL = f"""
with d as (select distinct src, dst from ({UNDIRECTED_EDGES_SQL})),
t as (select count(*)::bigint as n from d x join d y on x.dst = y.src join d z on z.src = x.src and z.dst = y.dst)
select n as triangles, 'a->b and b->a then a-b: TriangleSum = ' || chr(9) || n::varchar as line from t
"""

TRANSITIVE_TRIPLES_SQL = f"""
with d as (select distinct src, dst from ({UNDIRECTED_EDGES_SQL}))
select x.src as a, x.dst as b, y.dst as c from d x join d y on x.dst = y.src join d z on z.src = x.src and z.dst = y.dst
"""

READ_DIRECTED_EDGES_SQL = DIRECTED_EDGES_SQL
READ_UNDIRECTED_EDGES_SQL = UNDIRECTED_EDGES_SQL

EDGE_LINE_QUARANTINE_SQL = """
with l as (
  select path, line_no, line, len(string_split(regexp_replace(line, '(, )+$', ''), ', '))::int as fields
  from edge_lines where starts_with(path, 'edges/')
)
select path, line_no, line, fields,
  case when line = '' then 'empty' when fields < 2 then 'too_few' else 'too_many' end as reason
from l where fields <> 2
"""

EDGE_FILE_REPORT_SQL = """
with l as (
  select path, loaded_at,
    case when starts_with(path, 'edges/') then 'directed' else 'undirected' end as kind,
    case when starts_with(path, 'edges/') then string_split(regexp_replace(line, '(, )+$', ''), ', ')
         else string_split(regexp_replace(line, '\\t+$', ''), chr(9)) end as f
  from edge_lines where starts_with(path, 'edges/') or starts_with(path, 'mutual/')
)
select path, kind, count(*)::bigint as lines,
  sum(case when len(f) = 2 then 1 else 0 end)::bigint as edges,
  sum(case when len(f) <> 2 then 1 else 0 end)::bigint as rejected,
  sum(case when len(f) = 2 and f[1] = f[2] then 1 else 0 end)::bigint as self_loops,
  max(loaded_at) as loaded_at
from l group by path, kind
"""

COMPONENT_TRIANGLE_COUNTS_SQL = f"""
with p as ({TRIANGLES_PER_NODE_SQL}), c as ({MUTUAL_COMPONENTS_SQL})
select c.component, count(*)::bigint as nodes, (sum(p.degree) // 2)::bigint as pairs,
  (sum(p.triangles) // 3)::bigint as triangles
from p join c using (node) group by c.component
"""


# Links that nobody answered within seven days, seen from the latest arrival.
UNANSWERED_LINKS_SQL = """
with f as (select src, dst, min(loaded_at) as linked_at from links where dst is not null and src <> dst group by src, dst)
select f.src, f.dst, f.linked_at, f.linked_at + interval 7 days as remind_at
from f left join f b on b.src = f.dst and b.dst = f.src and b.linked_at <= f.linked_at + interval 7 days
where b.src is null and f.linked_at + interval 7 days < (select max(loaded_at) from links)
"""
