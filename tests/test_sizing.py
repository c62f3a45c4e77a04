"""Partition sizing from the size of the export."""

from __future__ import annotations

import os

from tallydesk.plans import sizing

TB = 1 << 40


def test_partitions_follow_the_input_size_within_bounds():
    assert sizing.scale_settings(0)["spark.sql.shuffle.partitions"] == "200"
    assert sizing.scale_settings(TB)["spark.sql.shuffle.partitions"] == str(TB // (256 * sizing.MIB))
    assert sizing.scale_settings(100 * TB)["spark.sql.shuffle.partitions"] == "409600"
    small = sizing.scale_settings(TB, partition_bytes=64 * sizing.MIB)
    assert small["spark.sql.shuffle.partitions"] == str(TB // (64 * sizing.MIB))
    assert small["spark.sql.files.maxPartitionBytes"] == small["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "64m"
    assert sizing.scale_settings(TB)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_measures_the_export_and_sets_the_session(spark, sf_dir):
    measured = sizing.input_bytes(spark, sf_dir)
    on_disk = sum(
        os.path.getsize(os.path.join(root, f)) for root, _, files in os.walk(sf_dir) for f in files
    )
    assert measured == on_disk
    keys = list(sizing.scale_settings(measured))
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = sizing.apply_scale_settings(spark, sf_dir, min_partitions=3)
        assert {k: spark.conf.get(k) for k in keys} == applied
        assert int(applied["spark.sql.shuffle.partitions"]) >= 3
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
