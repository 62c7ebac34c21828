"""Session sizing helper."""

from plantmetrics.session import scale_conf


def test_scale_conf_sizes_partitions():
    small = scale_conf(10 * 1024 * 1024, cores=8)
    big = scale_conf(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
