"""Warping and augmentation: geometry, reproducibility and the registered jobs."""

import numpy as np

import brute
from conftest import data_dir

from framesift.operators import augment
from framesift.registry import JOBS


def _quad_image():
    # A made-up frame: a white plate outline filled on a dark background.
    img = np.full((90, 160, 1), 20, np.uint8)
    img[40:52, 60:100] = 255
    pts = np.array([[60 / 160, 100 / 160, 100 / 160, 60 / 160], [40 / 90, 40 / 90, 52 / 90, 52 / 90]])
    return img, pts


def test_homography_maps_corners():
    src = np.array([[10.0, 50, 55, 5], [20, 18, 40, 44]])
    dst = augment.rect_points(0, 0, 100, 30)
    t = augment.homography(src, dst)
    assert np.allclose(augment.apply_points(t, src), dst, atol=1e-6)


def test_warp_without_rotation_lands_on_rectangle():
    img, pts = _quad_image()
    rect = (52.0, 86.0, 156.0, 121.0)
    out, moved = augment.warp_sample(img, pts, rect, (0, 0, 0), 208)
    assert np.allclose(moved * 208, augment.rect_points(*rect), atol=1e-6)
    assert out[103, 104, 0] > 0.95 and out[10, 10, 0] < 0.2


def test_augmentation_is_seeded_per_copy():
    img, pts = _quad_image()
    a = augment.augment_sample(img, pts, augment.sample_rng(7, 1, 0, 0))
    b = augment.augment_sample(img, pts, augment.sample_rng(7, 1, 0, 0))
    c = augment.augment_sample(img, pts, augment.sample_rng(7, 1, 0, 1))
    assert np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])
    assert not np.array_equal(a[1], c[1])
    assert a[0].shape == (208, 208, 3) and 0 <= a[0].min() and a[0].max() <= 1


def test_registered_jobs_cover_every_labelled_plate(spark):
    base = data_dir("odd")
    frame_ids = {r["image_id"] for r in brute.rows(base, "archived_frames")
                 if brute._gray(r["payload"]) is not None}
    quads = {(i, s) for i, s, pts, _ in brute.read_shape_files(base) if len(pts) == 4 and i in frame_ids}
    warped = JOBS["warp_training_samples"](spark, base).select("image_id", "shape_id", "copy").collect()
    assert {(r.image_id, r.shape_id) for r in warped} == quads and len(warped) == len(quads)
    copies = JOBS["augment_training_samples"](spark, base).select("image_id", "shape_id", "copy", "pts",
                                                                 "x1", "x2").collect()
    assert len(copies) == 4 * len(quads)
    for r in copies:
        xs = [p.x for p in r.pts]
        assert abs(min(xs) - r.x1) < 1e-9 and abs(max(xs) - r.x2) < 1e-9
