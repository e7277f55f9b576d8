"""Plan shape: no Python evaluation, no Cartesian products, filters pushed into the scan."""

import os

import pytest

from reelgraph.plans import landing_jobs, store_jobs

NAMES = ["describe_events", "object_frequencies", "event_activity_profiles", "label_counts", "shot_class_counts",
         "shot_phrases", "tag_events", "shots_by_activity", "term_quality_report", "normalize_terms"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_store_plan(spark, data_root, name):
    plan = plan_text(getattr(store_jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # The only nested-loop join allowed is the range join against the broadcast (size-checked) catalogue.
    assert plan.count("BroadcastNestedLoopJoin") <= plan.count("video_id") and (
        "BroadcastNestedLoopJoin" not in plan or "BuildRight" in plan
    )


def test_flagship_plan_pushes_filters_and_broadcasts_catalogue(spark, data_root):
    df = landing_jobs.parsed_lines(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(store_jobs.describe_events(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [Or(StringContains(p,hasVisual),StringContains(p,hasAural))]" in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert df.columns == landing_jobs.TRIPLE_COLUMNS
