"""Plan shape: built-in expressions only, and no pairwise joins in the silhouettes."""

import pytest

from sparkwise.plans import points as PP
from sparkwise.plans import ratings as PR
from sparkwise.plans import text as PT

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [PR.top_products, PR.normalize_ratings, PT.word_count, PT.top_words, PP.silhouette_exact, PP.silhouette_approx],
)
def test_no_python_in_core_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job", [PP.silhouette_exact, PP.silhouette_approx, PP.silhouette_points, PP.cluster_distance_sums]
)
def test_silhouettes_have_no_pairwise_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PAIRWISE_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(PT.word_count(spark, small_dir))
    assert "ReadSchema: struct<text:string>" in plan or "ReadSchema: struct<file_name:string,line_no:bigint,text:string>" in plan
