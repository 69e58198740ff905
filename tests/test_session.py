"""Session helpers: the shared checkpoint folder, scratch paths and cluster settings."""

from rivulet.session import cluster_conf, ensure_checkpoint_dir, scratch_path


def test_checkpoint_dir_is_reused(spark):
    first = ensure_checkpoint_dir(spark)
    assert first and ensure_checkpoint_dir(spark) == first
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(first)


def test_cluster_conf_scales_with_cores():
    small = cluster_conf(8)
    big = cluster_conf(4000, shuffle_bytes_hint=100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "32"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 << 20)
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"
