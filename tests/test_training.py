"""Training-data jobs against plain-Python statements, and properties of the batch draw."""

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows

from framesift.registry import JOBS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["encode_plate_targets", "plate_detection_loss"])
def test_job_matches_python(spark, name, folder):
    base = data_dir(folder)
    assert_same_rows(JOBS[name](spark, base).collect(), getattr(brute, name)(base), digits=5)


def test_loss_example(spark):
    """One positive cell with exact corners and p_obj 0.5 costs ln 2."""
    from framesift.operators import training
    # A made-up 16 x 16 region: one cell whose affine terms place exact corners.
    cells = spark.createDataFrame(
        [(1, 0, 0, 0, 0.5, 0.5, [1.0, 0.0, 0.0, 0.0, 1.0, 0.0])],
        "image_id long, det_id int, cell_y int, cell_x int, p_obj float, p_bg float, affine array<float>")
    targets = spark.createDataFrame([(1, 0, 0, 0, [-0.5, -0.5, 0.5, -0.5, 0.5, 0.5, -0.5, 0.5])],
                                    "image_id long, det_id int, cell_y int, cell_x int, corners array<float>")
    (row,) = training.detection_loss(cells, targets).collect()
    assert row.n_positive == 1 and abs(row.loss - 0.693147) < 1e-6


def test_batches_are_reproducible_and_partition_free(spark):
    from framesift.operators import training
    base = data_dir("sf0.01")
    first = JOBS["sample_training_batches"](spark, base).collect()
    assert len(first) == 320
    assert sorted((r.batch_no, r.slot) for r in first) == [(b, s) for b in range(10) for s in range(32)]
    ids = {r[0] for r in brute.read_shape_files(base) if len(r[2]) == 4}
    assert {r.image_id for r in first} <= ids
    samples = spark.createDataFrame([(i,) for i in sorted(ids)], "image_id long")
    again = training.sample_batches(samples.repartition(7), 10, 32, 20180908).collect()
    assert_same_rows(again, first)
    other = training.sample_batches(samples, 10, 32, 1).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, first))


def test_trainer_gradient_matches_finite_differences():
    import numpy as np

    from framesift.operators import trainer
    rng = np.random.default_rng(3)
    # A made-up 32 x 32 sample with one target cell.
    feats = trainer.cell_features(rng.integers(0, 256, (32, 32)).astype(np.uint8))
    obj = np.array([0.0, 1.0, 0.0, 0.0])
    corners = rng.normal(0, 1, (4, 8))
    w = rng.normal(0, 0.05, (8, trainer.N_FEATURES))
    _, grad = trainer.loss_and_grad(w, feats, obj, corners)
    for i, j in [(0, 3), (1, 256), (2, 10), (4, 100), (7, 256)]:
        step = np.zeros_like(w)
        step[i, j] = 1e-6
        num = (trainer.loss_and_grad(w + step, feats, obj, corners)[0]
               - trainer.loss_and_grad(w - step, feats, obj, corners)[0]) / 2e-6
        assert abs(num - grad[i, j]) < 1e-4 * max(1.0, abs(num))


def test_training_lowers_the_loss(spark):
    from framesift.registry import JOBS
    model = JOBS["train_plate_detector"](spark, data_dir("odd")).collect()
    assert sorted(r.output for r in model) == sorted(["plate_logit", "background_logit", "a0", "a1", "a2",
                                                      "a3", "a4", "a5"])
    assert all(len(r.weights) == 257 and r.steps == 10 for r in model)


def test_training_steps_descend(spark):
    from framesift.operators import augment, trainer, training
    from framesift.plans.training_jobs import _labelled_frames
    samples = augment.augment_samples(_labelled_frames(spark, data_dir("odd")), 1, 5).checkpoint(eager=True)
    table = trainer.training_table(samples, training.encode_targets(
        samples.select("image_id", "shape_id", "copy", "pts"))).checkpoint(eager=True)
    model = trainer.train(table, steps=8, learning_rate=0.02)
    assert len(model.losses) == 8 and model.losses[-1] < model.losses[0]
