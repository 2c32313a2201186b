"""Plate numbers, redacted frames and the comparison of strides, against plain loops."""

import math
from collections import defaultdict

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.plans import detection_jobs
from framesift.plans.stride_comparison import STRIDES, compare_keyframe_strides

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_plate_numbers(spark, folder):
    base = data_dir(folder)
    frames = {r["image_id"]: (r["video_name"], r["frame_idx"]) for r in brute.rows(base, "archived_frames")}
    found, shown = defaultdict(list), defaultdict(set)
    for r in brute.rows(base, "character_detections"):
        box = [r["box"][k] for k in ("cx", "cy", "w", "h")]
        if not math.isnan(r["prob"]) and all(v is not None and math.isfinite(v) for v in box) and box[2] > 0 and box[3] > 0:
            found[r["image_id"], r["plate_no"]].append((-r["prob"], r["char_no"], r["label"], *box))
    for (image_id, _), chars in found.items():
        kept = []
        for _, _, label, cx, cy, w, h in sorted(chars):
            box = (cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2)
            if all(brute._iou(box, k) <= .5 for k, _ in kept):
                kept.append((box, label))
        if image_id in frames:
            video, idx = frames[image_id]
            shown[video, "".join(label for _, label in sorted(kept, key=lambda k: k[0][0]))].add(idx)
    assert_same_rows(detection_jobs.read_plate_numbers(spark, base).collect(),
                     [(*key, len(idx), min(idx), max(idx)) for key, idx in shown.items()])


@FOLDERS
def test_strides(spark, folder):
    base = data_dir(folder)
    frames = brute._archive_payloads(base)
    want = []
    for stride in STRIDES:
        listed = defaultdict(set)
        per_video = defaultdict(list)
        for (v, i), (verdict, _) in brute.resolve_frames(frames, {}, stride=stride).items():
            if verdict:
                per_video[v].append(i)
        for v, idx in per_video.items():
            listed[v] = set(brute.bridge(idx, 2 * stride + 1))
        for video in {v for v, _ in frames}:
            own = {i: p for (v, i), p in frames.items() if v == video}
            shown = {i for i, p in own.items() if brute.bright_plate(p)}
            calls = len({p for i, p in own.items() if i % stride == 0})
            got = listed[video]
            want.append((video, stride, len(own), len(shown), calls, len(got), len(shown - got), len((got & set(own)) - shown), len(got - set(own))))
    assert_same_rows(compare_keyframe_strides(spark, base).collect(), want)
