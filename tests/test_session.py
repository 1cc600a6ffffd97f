"""Session helpers: shuffle sizing for command-line runs."""

from __future__ import annotations

from ordermill.session import shuffle_partitions_for, size_shuffles

from conftest import data_dir

GIB = 1 << 30


def test_small_inputs_get_three_partitions_per_core():
    assert shuffle_partitions_for(20 * 1024 * 1024, 8) == 24
    assert shuffle_partitions_for(0, 8) == 24


def test_partitions_grow_with_the_input():
    assert shuffle_partitions_for(5_000 * GIB, 800) == 5_000
    assert shuffle_partitions_for(5_000 * GIB + 1, 800) == 5_001


def test_partitions_keep_growing_for_very_large_inputs():
    assert shuffle_partitions_for(100 * 1024 * GIB, 8_000) == 102_400


def test_a_count_set_by_the_user_is_kept(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert size_shuffles(spark, data_dir("sf0.001")) == int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
