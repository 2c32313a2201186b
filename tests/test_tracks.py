"""Vehicle tracks against a plain walk over the frames."""

import random
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.operators.tracks import track_boxes
from framesift.plans.detection_jobs import track_vehicles

SCHEMA = "box_id long, video_name string, frame_idx long, class_id int, x1 double, y1 double, x2 double, y2 double"


def tracked(boxes):
    """``boxes``: ``(box_id, video, frame, class, x1, y1, x2, y2)``."""
    frames, track, members = defaultdict(list), {}, defaultdict(list)
    for b in boxes:
        frames[b[1], b[2]].append(b)
    for video, frame in sorted(frames):
        now = frames[video, frame]
        pairs = sorted((-iou, a[0], b[0]) for a in frames.get((video, frame - 1), []) for b in now
                       if (iou := brute._iou(a[4:], b[4:])) is not None and iou > .5)
        taken = set()
        for _, a, b in pairs:
            if a not in taken and b not in track:
                taken.add(a)
                track[b] = track[a]
        for b in now:
            members[track.setdefault(b[0], b[0])].append(b)
    common = lambda found: min(Counter(b[3] for b in found).items(), key=lambda c: (-c[1], c[0]))[0]
    return [(first, found[0][1], found[0][2], found[-1][2], len(found), common(found)) for first, found in members.items()]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_camera_boxes(spark, folder):
    base = data_dir(folder)
    boxes = [(r["box_id"], r["video_name"], r["frame_idx"], r["class_id"], *(r["box"][k] for k in ("x1", "y1", "x2", "y2")))
             for r in brute.rows(base, "camera_boxes") if r["class_id"] in (2, 3, 4, 6, 8) and r["score"] > 0.30000001192092896]
    assert_same_rows(track_vehicles(spark, base).collect(), tracked(boxes))


def test_rivals_copies_and_tracks_over_many_blocks(spark):
    rng = random.Random(4)
    ids = iter(rng.sample(range(2**53, 2**53 + 10_000), 2_000))
    boxes = [(next(ids), "parked", f, rng.choice([2, 3]), .5, .5, .75, .75) for f in range(-5, 95) if f != 60]
    for f in range(60):
        for _ in range(8):  # crowded frames, with equal, inverted and empty boxes among them
            x, y = rng.randint(0, 4) / 16, rng.randint(0, 4) / 16
            boxes.append((next(ids), "busy", f, rng.choice([2, 8]), x, y, x + rng.choice([-1, 0, 6, 7, 8]) / 16, y + rng.randint(6, 8) / 16))
    want = tracked(boxes)
    assert sorted(w[4] for w in want if w[1] == "parked") == [34, 65]
    assert_same_rows(track_boxes(spark.createDataFrame(boxes, SCHEMA), block_frames=4).collect(), want)


def test_no_boxes(spark):
    assert track_boxes(spark.createDataFrame([], SCHEMA)).collect() == []
