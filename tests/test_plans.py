"""Physical plans: scans read only the columns a job needs, filters reach the scan,
and no job runs row-at-a-time Python or a Cartesian product."""

from __future__ import annotations

import os
import re

import pytest

from tessera.plans import clustering as c
from tessera.plans import graph as g
from tessera.plans import text as t

SCANS = [
    (t.term_stats, "struct<path:string,text:string>", ["IsNotNull(path)"]),
    (t.daily_term_counts, "struct<path:string,text:string,written_at:timestamp>", []),
    (g.mutual_edges, "struct<src:string,dst:string>", ["IsNotNull(dst)"]),
    (g.late_link_arrivals, "struct<created_at:timestamp,loaded_at:timestamp>", []),
    (g.read_directed_edges, "struct<path:string,line_no:bigint,line:string>", ["StringStartsWith(path,edges/)"]),
    (c.assign_clusters, "struct<point_id:string,features:array<double>,observed_at:timestamp>", ["IsNotNull(features)"]),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job,schema,pushed", SCANS, ids=[j.__name__ for j, _, _ in SCANS])
def test_scan_is_pruned_and_filtered(spark, folder, job, schema, pushed):
    plan = plan_of(job(spark, folder))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all(s == schema for s in schemas)
    filters = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    for f in pushed:
        assert f in filters


@pytest.mark.parametrize("job", [t.inverted_index, t.document_stats, t.tf_idf, g.mutual_triangle_count,
                                 g.triangles_per_node, g.reciprocity_by_node, g.one_way_edges, c.kmeans_step,
                                 c.cluster_sizes_per_day], ids=lambda j: j.__name__)
def test_no_row_python_or_cartesian_product(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
