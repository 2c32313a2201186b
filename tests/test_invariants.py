"""Invariants of the plate-frame search: partitioning never changes results, and
a cache that holds a run's fresh verdicts leaves nothing to infer."""

import os

from pyspark.sql import functions as F

from conftest import data_dir

from framesift.operators import cache as vc


def test_upsert_publishes_latest_and_rejects_bad_hashes(spark):
    from framesift.plans.archive_jobs import upsert_verdict_cache
    base = data_dir("odd")
    cache = spark.read.parquet(os.path.join(base, "verdict_cache.parquet"))
    some = cache.filter(F.col("sha1").rlike("^[0-9a-f]{40}$")).select("detector_id", "sha1", "has_plate").first()
    # Made-up batch: one flipped verdict for a stored hash and one malformed hash.
    new = spark.createDataFrame([(some.detector_id, some.sha1, not some.has_plate),
                                 (some.detector_id, "NOT-A-HASH", True)],
                                "detector_id string, sha1 string, has_plate boolean")
    merged = upsert_verdict_cache(spark, base, new)
    row = merged.filter((F.col("detector_id") == some.detector_id) & (F.col("sha1") == some.sha1)).collect()
    assert len(row) == 1 and row[0].has_plate == (not some.has_plate)
    assert row[0].run_id == vc.next_run_id(cache)
    assert merged.filter(F.col("sha1") == "NOT-A-HASH").count() == 0
    assert merged.groupBy("detector_id", "sha1").count().filter("count > 1").count() == 0
