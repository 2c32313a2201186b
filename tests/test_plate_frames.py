"""The plate-frame search against a plain-Python statement of its rules."""

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.registry import JOBS

CASES = ["plate_frames_cold", "plate_frames_warm", "resolve_frame_verdicts", "plate_run_summary",
         "run_detector_on_keyframes", "plate_frames_from_uploads", "plate_frames_from_captures", "plate_segments"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_python(spark, name, folder):
    base = data_dir(folder)
    expected = getattr(brute, name)(base)
    got = JOBS[name](spark, base).collect()
    assert_same_rows(got, expected)
