"""Rows that can't be read are set aside; the good rows beside them come back."""

import numpy as np

from framesift.operators.boxes import to_pixel_boxes
from framesift.sources.labels import malformed_shape_lines, read_shapes

JPEG = b"\xff\xd8\xff\xe0 stands for a JPEG file \xff\xd9"


def test_shape_count_beyond_the_int_range(spark):
    text = "2000000000,0.1,0.2\n2147483647,0.1\n3,0.1,0.2,0.3,0.4,0.5,0.6,ABC,"
    files = spark.createDataFrame([("file:/labels/shapes/7.txt", text)], "path string, text string")
    assert [(r.image_id, len(r.pts), r.text) for r in read_shapes(files).collect()] == [(7, 3, "ABC")]
    assert [r.line_no for r in malformed_shape_lines(files).collect()] == [1, 2]


def test_boxes_beyond_the_int_range(spark):
    nan, rows = float("nan"), []
    rows = [(1, nan, 0.5, 1e30, 0.75, 100, 80), (2, -1e30, -1e30, 1e30, 1e30, 100, 80), (3, None, 0.5, 0.5, 0.75, 100, 80), (4, 0.1, 0.5, 0.5, 0.75, 100, 80)]
    df = spark.createDataFrame(rows, "id int, x1 double, y1 double, x2 double, y2 double, W int, H int")
    got = {r.id: (r.left, r.top, r.right, r.bottom) for r in to_pixel_boxes(df, clamp=False).collect()}
    low, high = -2**31, 2**31 - 1
    assert got == {1: (0, 40, high, 60), 2: (low, low, high, high), 3: (None, 40, 50, 60), 4: (10, 40, 50, 60)}
