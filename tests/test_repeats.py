"""Footage shared by uploads, against comparing all their frames."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.operators.repeats import repeated_footage
from framesift.plans.ingest_jobs import find_repeated_footage


def shared(uploads, min_frames=14):
    """``uploads``: for each upload id, its pictures by frame number."""
    out = []
    for a, b in combinations(sorted(uploads), 2):
        places, length, best = defaultdict(list), {}, (0,)
        for j, picture in sorted(uploads[b].items()):
            places[picture].append(j)
        for i, picture in sorted(uploads[a].items()):
            for j in places[picture]:
                n = length[i, j] = length.get((i - 1, j - 1), 0) + 1
                best = min(best, (-n, i - n + 1, j - n + 1))
        if -best[0] >= min_frames:
            out.append((a, b, -best[0], *best[1:]))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_uploads(spark, folder):
    base = data_dir(folder)
    folders = defaultdict(dict)
    for r in sorted(brute.rows(base, "landing_bags"), key=lambda r: r["path"]):
        place, _, name = r["path"].rpartition("/")
        payloads = brute.bag_payloads(r["content"])
        if (m := re.fullmatch(r"([0-9]+)_[0-9]+\.bin", name)) and payloads:
            for i, payload in enumerate(payloads, int(m[1])):
                folders[place].setdefault(i, payload)
    want = shared({r["upload_id"]: folders[r["bag_dir"]] for r in brute.rows(base, "uploads")})
    assert_same_rows(find_repeated_footage(spark, base).collect(), want)


@pytest.mark.parametrize("seed", range(3))
def test_still_scenes_flicker_and_gaps(spark, seed):
    rng = random.Random(seed)
    scenes = [[rng.choice("abc")] * rng.randint(1, 12) for _ in range(12)]
    uploads = {}
    for upload in range(12):
        pictures = [p for _ in range(14) for p in rng.choice(scenes)]
        uploads[upload] = {i: p for i, p in enumerate(pictures, rng.randint(0, 9)) if rng.random() > .01}
    uploads[20], uploads[21] = {i: "s" for i in range(3000)}, {i: "s" for i in range(5, 2000) if i != 40}
    uploads[22], uploads[23] = ({i: f"{i - first}" for i in range(first, first + n)} for first, n in ((0, 14), (7, 30)))
    uploads[24] = {i: f"{i}" for i in range(13)}
    rows = [(u, i, p) for u, frames in uploads.items() for i, p in frames.items()]
    got = repeated_footage(spark.createDataFrame(rows, "upload_id long, frame_idx long, picture string")).collect()
    small = {u: frames for u, frames in uploads.items() if u not in (20, 21)}
    want = shared(small) + [(20, 21, 1959, 0, 41)]
    assert len(want) > 20 and (22, 23, 14, 0, 7) in want
    assert_same_rows(got, want)


def test_no_frames(spark):
    assert repeated_footage(spark.createDataFrame([], "upload_id long, frame_idx long, picture string")).collect() == []
