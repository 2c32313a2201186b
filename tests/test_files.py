"""Upload, capture, bag and annotation-file jobs against plain-Python statements."""

import os

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.registry import JOBS

CASES = ["scan_landing_bags", "unpack_landing_bags", "latest_uploads", "ingest_landing_bags",
         "ingest_capture_files", "repack_archived_bags", "write_plate_frame_lists", "read_box_label_files",
         "write_box_label_files", "box_label_geometry", "read_shape_files", "write_shape_files"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_python(spark, name, folder):
    base = data_dir(folder)
    expected = getattr(brute, name)(base)
    got = JOBS[name](spark, base).collect()
    assert_same_rows(got, expected)


def test_box_labels_round_trip(spark, tmp_path):
    from framesift.sources import labels
    base = data_dir("odd")
    parsed = labels.read_box_labels(spark.read.parquet(os.path.join(base, "box_label_files.parquet")))
    out = str(tmp_path / "boxes")
    manifest = labels.write_box_labels(parsed, out).collect()
    assert {m.file.rsplit("/", 1)[-1] for m in manifest} == {f"{r.image_id}.txt" for r in parsed.collect()}
    back = labels.read_box_labels(labels.read_text_files(spark, out))
    assert_same_rows(back.collect(), parsed.collect(), digits=5)


def test_shapes_round_trip_drops_small_polygons(spark, tmp_path):
    from pyspark.sql import functions as F

    from framesift.sources import labels
    base = data_dir("odd")
    parsed = labels.read_shapes(spark.read.parquet(os.path.join(base, "shape_files.parquet")))
    out = str(tmp_path / "shapes")
    labels.write_shapes(parsed, out).collect()
    back = labels.read_shapes(labels.read_text_files(spark, out))
    kept = parsed.filter(F.size("pts") >= 3)
    strip = lambda df: df.select("image_id", "pts", "text").collect()
    assert_same_rows(strip(back), strip(kept), digits=5)
    # Every image keeps a file, even when all its shapes were dropped.
    names = {p.rsplit("/", 1)[-1] for p in os.listdir(out) if p.endswith(".txt")}
    assert names == {f"{r.image_id}.txt" for r in parsed.select("image_id").distinct().collect()}


def test_box_labels_without_probabilities(spark):
    from pyspark.sql import functions as F

    from framesift.sources import labels
    parsed = labels.read_box_labels(spark.read.parquet(os.path.join(data_dir("odd"), "box_label_files.parquet")))
    lines = labels.format_box_lines(parsed, write_probs=False).collect()
    assert lines and all(len(r.line.split(" ")) == 5 for r in lines)
    assert parsed.filter(F.col("score").isNotNull()).count() > 0


def test_geometry_resize_keeps_centres(spark):
    from framesift.operators.boxes import with_box_geometry
    # A made-up box, re-sized about its centre.
    df = spark.createDataFrame([(0.1, 0.2, 0.5, 0.4)], "x1 double, y1 double, x2 double, y2 double")
    (r,) = with_box_geometry(df, resize_to=(0.2, 0.1)).collect()
    assert abs(r.w - 0.2) < 1e-12 and abs(r.h - 0.1) < 1e-12 and abs(r.cx - 0.3) < 1e-12 and abs(r.cy - 0.3) < 1e-12


def test_six_decimals_round_the_exact_value(spark):
    import random

    from pyspark.sql import functions as F

    from framesift.functions.text import fixed6, fixed6_list
    rng = random.Random(7)
    values = [0.0078125, 0.1234565, -0.0000001, 0.0, 0.9999995, 2.5e-7, 1.5e-6, 123456.7890125, float("nan"),
              float("inf"), float("-inf")]
    values += [k / 2 ** 20 for k in range(0, 4000, 3)] + [rng.uniform(-2, 2) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", fixed6(F.col("x")).alias("s")).collect():
        assert r.s == f"{r.x:.6f}", (r.x, r.s)
    (row,) = spark.createDataFrame([([0.0078125, -1.5],)], "v array<double>").select(
        fixed6_list(F.col("v")).alias("s")).collect()
    assert row.s == "0.007812,-1.500000,"
