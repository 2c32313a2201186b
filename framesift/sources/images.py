"""Image files in a folder, decoded by Spark's image source.

JPEG and PNG files (any case of the extension) directly in the folder are
read into Spark's image struct, flattened to ``origin, height, width,
n_channels, mode, data`` (colour data in BGR order).  The content, not the
name, tells the format.  Files that do not
decode are kept with ``height = -1`` unless ``drop_invalid`` is set.
"""

from __future__ import annotations

import re

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.functions.files import resolve

IMAGE_NAME = re.compile(r".*\.(jpg|jpeg|png|JPG|JPEG|PNG)")
IMAGE_GLOB = "*.{jpg,jpeg,png,JPG,JPEG,PNG}"


def read_images(spark: SparkSession, folder: str, drop_invalid: bool = False) -> DataFrame:
    """Decoded images of the JPEG and PNG files in ``folder`` (not recursive)."""
    raw = (spark.read.format("image").option("dropInvalid", str(drop_invalid).lower())
           .option("pathGlobFilter", IMAGE_GLOB).load(folder))
    images = raw.select(F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                        F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
                        F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))
    if drop_invalid:
        return images
    # File sources skip empty files; they are images that don't decode, too.
    store, path = resolve(folder)
    empty = [(f.path, -1, -1, -1, -1, b"") for f in store.get_file_info(pafs.FileSelector(path))
             if f.size == 0 and IMAGE_NAME.fullmatch(f.base_name)]
    return images.unionByName(spark.createDataFrame(empty, images.schema)) if empty else images
