"""The shared checkpoint folder comes from the session's own setting."""

from framesift.session import checkpoint_dir, scratch_path


def test_checkpoint_folder_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    folder = checkpoint_dir(spark)
    assert configured.rstrip("/").rsplit("/", 1)[-1] in folder
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/")) and b.startswith(folder.rstrip("/"))


def test_session_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"
