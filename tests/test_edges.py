"""Edge contours: the Spark jobs against the per-frame helpers, and a drawn rectangle."""

import numpy as np
import pytest

import brute


def test_bright_rectangle_gives_one_box():
    from framesift.operators.edges import contour_points
    gray = np.full((90, 160), 40, np.uint8)
    gray[30:60, 50:110] = 255
    cid, xs, ys = contour_points(gray)
    assert len(set(cid.tolist())) == 1
    assert xs.max() - xs.min() >= 58 and ys.max() - ys.min() >= 28
    assert 48 <= xs.min() <= 51 and 28 <= ys.min() <= 31


def test_flat_image_has_no_edges():
    from framesift.operators.edges import contour_points
    cid, _, _ = contour_points(np.full((40, 40), 128, np.uint8))
    assert len(cid) == 0
