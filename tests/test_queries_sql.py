"""Jobs over whole tables compared with DuckDB running their reference SQL.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_close, assert_same, duck
from tessera.plans import clustering as c
from tessera.plans import graph as g
from tessera.plans import text as t

CASES = {
    "read_corpus": (t.read_corpus, t.READ_CORPUS_SQL),
    "tokenize": (t.tokenize, t.TOKENIZE_SQL),
    "term_frequencies": (t.term_frequencies, t.TERM_FREQUENCIES_SQL),
    "term_stats": (t.term_stats, t.TERM_STATS_SQL),
    "inverted_index_job": (t.inverted_index_job, t.INVERTED_INDEX_JOB_SQL),
    "document_stats": (t.document_stats, t.DOCUMENT_STATS_SQL),
    "top_terms_by_doc_freq": (t.top_terms_by_doc_freq, t.TOP_TERMS_BY_DOC_FREQ_SQL),
    "term_search_all": (t.term_search_all, t.TERM_SEARCH_ALL_SQL),
    "corpus_file_report": (t.corpus_file_report, t.CORPUS_FILE_REPORT_SQL),
    "daily_term_counts": (t.daily_term_counts, t.DAILY_TERM_COUNTS_SQL),
    "term_search_any": (t.term_search_any, t.TERM_SEARCH_ANY_SQL),
    "posting_lists": (t.posting_lists, t.POSTING_LISTS_SQL),
    "centroid_shift": (c.centroid_shift, c.CENTROID_SHIFT_SQL),
    "inverted_index_latest": (t.inverted_index_latest, t.INVERTED_INDEX_LATEST_SQL),
    "tf_idf": (t.tf_idf, t.TF_IDF_SQL),
    "spelling_suggestions": (t.spelling_suggestions, t.SPELLING_SUGGESTIONS_SQL),
    "phrase_search": (t.phrase_search, t.PHRASE_SEARCH_SQL),
    "ranked_search": (t.ranked_search, t.RANKED_SEARCH_SQL),
    "partner_suggestions": (g.partner_suggestions, g.PARTNER_SUGGESTIONS_SQL),
    "edge_file_report": (g.edge_file_report, g.EDGE_FILE_REPORT_SQL),
    "mutual_graph_job": (g.mutual_graph_job, g.MUTUAL_GRAPH_JOB_SQL),
    "mutual_triangle_count_job": (g.mutual_triangle_count_job, g.MUTUAL_TRIANGLE_COUNT_JOB_SQL),
    "mutual_triangle_count_with_loops": (g.mutual_triangle_count_with_loops, g.MUTUAL_TRIANGLE_COUNT_WITH_LOOPS_SQL),
    "directed_triangle_count_job": (g.directed_triangle_count_job, g.DIRECTED_TRIANGLE_COUNT_JOB_SQL),
    "read_directed_edges": (g.read_directed_edges, g.READ_DIRECTED_EDGES_SQL),
    "read_undirected_edges": (g.read_undirected_edges, g.READ_UNDIRECTED_EDGES_SQL),
    "edge_line_quarantine": (g.edge_line_quarantine, g.EDGE_LINE_QUARANTINE_SQL),
    "one_way_edges": (g.one_way_edges, g.ONE_WAY_EDGES_SQL),
    "mutual_components": (g.mutual_components, g.MUTUAL_COMPONENTS_SQL),
    "mutual_degree_distribution": (g.mutual_degree_distribution, g.MUTUAL_DEGREE_DISTRIBUTION_SQL),
    "top_followed_nodes": (g.top_followed_nodes, g.TOP_FOLLOWED_NODES_SQL),
    "mutual_links_per_day": (g.mutual_links_per_day, g.MUTUAL_LINKS_PER_DAY_SQL),
    "late_link_arrivals": (g.late_link_arrivals, g.LATE_LINK_ARRIVALS_SQL),
    "graph_hub_report": (g.graph_hub_report, g.GRAPH_HUB_REPORT_SQL),
    "reciprocal_edges": (g.reciprocal_edges, g.RECIPROCAL_EDGES_SQL),
    "canonical_edges": (g.canonical_edges, g.CANONICAL_EDGES_SQL),
    "mutual_edges": (g.mutual_edges, g.MUTUAL_EDGES_SQL),
    "adjacency": (g.adjacency, g.ADJACENCY_SQL),
    "two_hop_paths": (g.two_hop_paths, g.TWO_HOP_PATHS_SQL),
    "triangles": (g.triangles, g.TRIANGLES_SQL),
    "mutual_triangle_count": (g.mutual_triangle_count, g.MUTUAL_TRIANGLE_COUNT_SQL),
    "triangles_per_node": (g.triangles_per_node, g.TRIANGLES_PER_NODE_SQL),
    "clustering_coefficient": (g.clustering_coefficient, g.CLUSTERING_COEFFICIENT_SQL),
    "reciprocity_by_node": (g.reciprocity_by_node, g.RECIPROCITY_BY_NODE_SQL),
    "component_triangle_counts": (g.component_triangle_counts, g.COMPONENT_TRIANGLE_COUNTS_SQL),
    "read_points": (c.read_points, c.READ_POINTS_SQL),
    "read_centroids": (c.read_centroids, c.READ_CENTROIDS_SQL),
    "point_line_quarantine": (c.point_line_quarantine, c.POINT_LINE_QUARANTINE_SQL),
    "centroid_distances": (c.centroid_distances, c.CENTROID_DISTANCES_SQL),
    "assign_clusters": (c.assign_clusters, c.ASSIGN_CLUSTERS_SQL),
    "kmeans_step": (c.kmeans_step, c.KMEANS_STEP_SQL),
    "cluster_sizes_per_day": (c.cluster_sizes_per_day, c.CLUSTER_SIZES_PER_DAY_SQL),
    "point_line_duplicates": (c.point_line_duplicates, c.POINT_LINE_DUPLICATES_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder, sql))


# Means of many doubles: Spark and DuckDB add in different orders, so the
# last bits differ and a value can fall either side of a 6-place rounding.
CLOSE_CASES = {
    "kmeans_one_pass_job": (c.kmeans_one_pass_job, c.KMEANS_ONE_PASS_JOB_SQL),
}


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CLOSE_CASES))
def test_matches_reference_sql_within_rounding(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    job, sql = CLOSE_CASES[name]
    assert_close(job(spark, folder), duck(folder, sql), tol=1e-9)

