"""Physical-plan checks: no pair-everything joins, no single-partition windows,
no row-at-a-time Python, and image bytes read only by jobs that hash or decode them."""

import re

import pytest

from conftest import data_dir


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


def test_search_never_partitions_by_video_alone(spark):
    """A video holding a large share of all frames must still spread over many tasks."""
    from framesift.plans import archive_jobs
    base = data_dir("sf0.001")
    resolved = archive_jobs.resolve_frame_verdicts(spark, base)
    plan = _plan(resolved)
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert parts and any("bag_idx" in p for p in parts)
    assert not any(re.fullmatch(r"video_id#\d+, \d+", p) for p in parts), parts
    bridged = _plan(archive_jobs.plate_frames_cold(spark, base))
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", bridged)
    assert any("_bucket" in p for p in parts), parts
