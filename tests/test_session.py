"""Session helpers: shuffle sizing, the shared checkpoint folder and scratch paths."""

from parquetry.session import checkpoint_dir, partitions_for, scratch_path


def test_partitions_for_sizes_by_bytes():
    assert partitions_for(0) == 8
    assert partitions_for(256 * 1024 * 1024 * 100) == 100
    assert partitions_for(256 * 1024 * 1024 * 100 + 1) == 101


def test_checkpoint_folder_is_the_sessions_and_scratch_paths_are_fresh(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(folder + "/job-") and b.startswith(folder + "/job-")


def test_required_settings_are_applied(spark):
    from parquetry.session import apply_required_conf

    apply_required_conf(spark)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
