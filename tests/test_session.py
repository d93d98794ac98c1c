"""Session helpers: the checkpoint folder comes from the session, scratch paths are fresh."""

from reelstats.session import checkpoint_root, scratch_path


def test_checkpoint_root_is_the_sessions(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert checkpoint_root(spark) == root


def test_scratch_paths_are_fresh_and_under_the_root(spark):
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/job-") and b.startswith(checkpoint_root(spark) + "/job-")
