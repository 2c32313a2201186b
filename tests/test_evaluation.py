"""Detector evaluation, plate outlines and the upload audit, against plain loops."""

import math
import random
import re
from collections import defaultdict

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.operators.evaluation import evaluate_classes
from framesift.operators.running import running_totals
from framesift.plans import detection_jobs, ingest_jobs


def iou(a, b):
    value = brute._iou(a, b)
    return -1 if value is None else value


def evaluated(predictions, labels):
    """Predictions of all images in one ranking: ``(class, score, image, det_id, box)``; labels ``(class, image, det_id, box)``."""
    free, out = defaultdict(list), []
    for c, image, det_id, box in sorted(labels):
        free[c, image].append(box)
    for c in {p[0] for p in predictions} | {x[0] for x in labels}:
        hits = seen = 0
        total = 0.0
        n_labels = sum(x[0] == c for x in labels)
        for _, score, image, det_id, box in sorted((p for p in predictions if p[0] == c), key=lambda p: (-p[1], *p[2:])):
            seen += 1
            best = max(free[c, image], key=lambda t: iou(t, box), default=None)
            if best is not None and iou(best, box) > .5:
                free[c, image].remove(best)
                hits += 1
                total += hits / seen
        out.append((c, n_labels, seen, hits, hits / seen if seen else None, hits / n_labels if n_labels else None,
                    total / n_labels if n_labels else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_detections(spark, folder):
    base = data_dir(folder)
    labels = [(r[2], r[0], r[1], tuple(r[4:8])) for r in brute.read_box_label_files(base)]
    files = {brute._stem(r["path"]) for r in brute.rows(base, "box_label_files")}
    predictions = [(r["class_id"], r["score"], r["image_id"], r["det_id"], tuple(r["box"][k] for k in ("x1", "y1", "x2", "y2")))
                   for r in brute.rows(base, "detections") if r["image_id"] in files and not math.isnan(r["score"])]
    assert_same_rows(detection_jobs.evaluate_detections(spark, base).collect(), evaluated(predictions, labels))


def test_rivals_for_the_same_label(spark):
    rng = random.Random(2)
    box = lambda: (x := rng.randint(0, 2) / 16, y := rng.randint(0, 2) / 16, x + rng.choice([-1, 6, 7, 8]) / 16, y + rng.randint(6, 8) / 16)
    labels = [(rng.randint(1, 2), image, k, box()) for image in range(40) for k in range(6)]
    predictions = [(rng.randint(1, 3), rng.choice([.5, .25, .75]), image, k, box()) for image in range(42) for k in range(12)]
    got = evaluate_classes(
        spark.createDataFrame([(i, k, c, s, *b) for c, s, i, k, b in predictions],
                              "image_id long, det_id int, class_id int, score float, x1 double, y1 double, x2 double, y2 double"),
        spark.createDataFrame([(i, k, c, *b) for c, i, k, b in labels],
                              "image_id long, det_id int, class_id int, x1 double, y1 double, x2 double, y2 double"))
    want = evaluated(predictions, labels)
    assert sum(w[3] for w in want) > 30
    assert_same_rows(got.collect(), want)


def test_running_totals_cross_partitions(spark):
    from pyspark.sql import functions as F
    values = [(g, i, (i * 7) % 5) for g in range(3) for i in range(1000 if g == 1 else 20)]
    frame = spark.createDataFrame(values, "g int, i int, v int").repartition(5)
    got = running_totals(frame, ["g"], [F.col("i").desc()], {"total": F.col("v"), "place": F.lit(1)})
    want, sums = [], defaultdict(int)
    for g, i, v in sorted(values, key=lambda r: (r[0], -r[1])):
        sums[g] += v
        sums[g, "n"] += 1
        want.append((g, i, v, sums[g], sums[g, "n"]))
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_plate_is_located_once(spark, folder):
    base = data_dir(folder)
    cells = {(r["image_id"], r["det_id"], r["cell_y"], r["cell_x"]): r["p_obj"] for r in brute.rows(base, "plate_cells")}
    frames = {r["image_id"]: r for r in brute.rows(base, "archived_frames")}
    quads = defaultdict(list)
    for r in detection_jobs.plate_quads_in_frame(spark, base).collect():
        pts = [(p.x, p.y) for p in r.pts]
        if r.image_id in frames and all(math.isfinite(v) for p in pts for v in p):
            score = cells[r.image_id, r.det_id, r.cell_y, r.cell_x]
            quads[r.image_id].append((-score, r.det_id, r.cell_y, r.cell_x, pts))
    want = []
    for image_id, found in quads.items():
        kept = []
        for score, det_id, _, _, pts in sorted(found):
            xs, ys = zip(*pts)
            box = (min(xs), min(ys), max(xs), max(ys))
            if all(iou(box, k) <= .5 for k in kept):
                kept.append(box)
                frame = frames[image_id]
                want.append((image_id, len(kept), frame["video_name"], frame["frame_idx"], det_id, -score, pts))
    assert_same_rows(detection_jobs.locate_plates(spark, base).collect(), want)


def test_overlapping_plates_of_different_regions(spark):
    from framesift.operators.plates import distinct_plates
    square = lambda x, y, side=.1: [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]
    nan = float("nan")
    quads = [(1, 0, 0, 0, .6, square(.1, .1)), (1, 1, 0, 0, .9, square(.11, .1)), (1, 2, 0, 0, .7, square(.5, .5)), (1, 3, 0, 0, .7, square(.5, .5)),
             (1, 4, 0, 0, .99, square(nan, .5)), (1, 5, 0, 0, .8, square(.7, .7, 0)), (1, 6, 0, 0, .8, square(.7, .7, 0)), (2, 0, 3, 1, .6, square(.1, .1))]
    frame = spark.createDataFrame(quads, "image_id long, det_id int, cell_y int, cell_x int, score double, pts array<struct<x:double,y:double>>")
    got = sorted((r.image_id, r.plate_no, r.det_id) for r in distinct_plates(frame).collect())
    assert got == [(1, 1, 1), (1, 2, 5), (1, 3, 6), (1, 4, 2), (2, 1, 0)]


def audited(base):
    bags = defaultdict(list)
    for r in brute.rows(base, "landing_bags"):
        folder, _, name = r["path"].rpartition("/")
        if m := re.fullmatch(r"([0-9]+)_[0-9]+\.bin", name):
            start, payloads = int(m[1]), brute.bag_payloads(r["content"])
            bags[folder].append(None if payloads is None or start >= 2**63 else range(start, start + len(payloads)))
    out = {}
    for r in brute.rows(base, "uploads"):
        found = bags[r["bag_dir"]]
        received = {i for b in found if b is not None for i in b}
        missing = len(set(range(r["n_frames"])) - received)
        extra = sum(i >= r["n_frames"] for i in received)
        broken = found.count(None)
        out[r["upload_id"]] = (r["upload_id"], r["video_name"], r["n_frames"], len(received), missing, extra, len(found), broken,
                               not (missing or extra or broken))
    return list(out.values())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_audit_of_stored_uploads(spark, folder):
    base = data_dir(folder)
    assert_same_rows(ingest_jobs.audit_uploads(spark, base).collect(), audited(base))
