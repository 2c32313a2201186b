"""Training-data jobs: target grids from labelled plates, loss of recorded
network output, and reproducible training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.operators import augment, trainer, training
from framesift.session import checkpoint_dir, scratch_path
from framesift.sources import labels
from framesift.sources.tables import ROW_ADDRESS, read_table, rows_at, with_row_address

# Seed of the default batch draw; callers pass their own for other draws.
BATCH_SEED = 20180908


def _shapes(spark: SparkSession, base: str) -> DataFrame:
    return labels.read_shapes(read_table(spark, base, "shape_files"))


def encode_plate_targets(spark: SparkSession, base: str) -> DataFrame:
    """Positive target cells (208 x 208 input, stride 16) of every labelled plate quadrilateral."""
    return training.encode_targets(_shapes(spark, base)).select(
        "image_id", "shape_id", "cell_y", "cell_x", "obj", "corners")


def plate_detection_loss(spark: SparkSession, base: str) -> DataFrame:
    """Training loss of recorded square plate-network outputs against each image's first plate quad."""
    cells = read_table(spark, base, "plate_cells").filter(F.col("in_w") == F.col("in_h"))
    regions = cells.select("image_id", "det_id", "in_w").distinct()
    quads = training.first_quads(_shapes(spark, base))
    targets = training.encode_targets(regions.join(quads, "image_id"), dim="in_w")
    return training.detection_loss(cells, targets).select("image_id", "det_id", "n_positive", "loss")


def sample_training_batches(spark: SparkSession, base: str, n_batches: int = 10, size: int = 32,
                            seed: int = BATCH_SEED) -> DataFrame:
    """``n_batches`` batches of ``size`` labelled images drawn uniformly with replacement."""
    samples = _shapes(spark, base).filter(F.size("pts") == 4).select("image_id")
    return training.sample_batches(samples, n_batches, size, seed)


def _labelled_frames(spark: SparkSession, base: str) -> DataFrame:
    """Frames with their 4-point plate outlines; one stored row of each labelled frame is picked by keys and read in place."""
    checkpoint_dir(spark)
    frames = with_row_address(read_table(spark, base, "archived_frames"))
    picked = (frames.join(augment.quads_per_image(_shapes(spark, base)), "image_id").groupBy("image_id")
              .agg(F.min(F.struct(*ROW_ADDRESS)).alias("_r"), F.first("shapes").alias("shapes"))
              .select("_r.*", "shapes").checkpoint(eager=True))
    return rows_at(frames.select("image_id", "payload", *ROW_ADDRESS), picked).drop(*ROW_ADDRESS)


def warp_training_samples(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled plate warped onto a centred rectangle of a 208 x 208 canvas with a 3-D rotation."""
    return augment.warp_samples(_labelled_frames(spark, base))


def augment_training_samples(spark: SparkSession, base: str, copies: int = 4, seed: int = BATCH_SEED) -> DataFrame:
    """Four seeded augmented copies of every labelled plate."""
    return augment.augment_samples(_labelled_frames(spark, base), copies, seed)


def train_plate_detector(spark: SparkSession, base: str, steps: int = 10, copies: int = 2,
                         seed: int = BATCH_SEED) -> DataFrame:
    """Train the plate-corner model on augmented labelled frames; returns and stores the weights.

    The augmented samples and their targets are checkpointed once; each
    training step is then one distributed pass over them.
    """
    checkpoint_dir(spark)
    samples = augment.augment_samples(_labelled_frames(spark, base), copies, seed).checkpoint(eager=True)
    targets = training.encode_targets(samples.select("image_id", "shape_id", "copy", "pts"))
    table = trainer.training_table(samples, targets).checkpoint(eager=True)
    model = trainer.model_table(spark, trainer.train(table, steps))
    model.write.parquet(scratch_path(spark, "plate-model"))
    return model
