"""Tests for temporary storage, salted joins and ordering across partitions."""

import os
from collections import Counter
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from linkloom.operators.settling import rank_converged
from linkloom.runtime import ordering, skew
from linkloom.runtime.frames import estimated_bytes
from linkloom.runtime.workspace import (
    CHECKPOINT_SETTING,
    MAX_ESTIMATE_BITS,
    Workspace,
    loop_partitions,
    shared_root,
)
from tests.support.faults import simulate_executor_loss
from tests.support.plain import collect_by_title, frame, make_link_graph, settled_ranks


def list_stored_files(spark):
    roots = shared_root(spark), spark.sparkContext.getCheckpointDir()
    entries = (entry for root in roots for entry in os.walk(urlsplit(root).path))
    return {
        os.path.join(directory, name)
        for directory, _, names in entries
        for name in names
    }


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with key 0 in a third of rows, null in a sixth, and the rest unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(n_rows).select(key.alias("key"), row_id.alias("row"))


def test_failed_job_cleans_up_files_cache_and_config(spark):
    files_before = list_stored_files(spark)
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), Workspace(spark) as work, work.looping(
        10**9
    ):
        cached = work.hold(work.cut(work.save(spark.range(5))))
        assert int(cached.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= 500
        assert cached.count() == 5 and list_stored_files(spark) > files_before
        raise ZeroDivisionError
    assert list_stored_files(spark) <= files_before
    assert not cached.storageLevel.useMemory
    assert spark.conf.getAll == original_conf


def test_loop_does_not_modify_caller_session_config(spark, work):
    original_conf = spark.conf.getAll
    with work.looping(1):
        counts = work.cut(spark.range(9).groupBy(col("id") % 4).count())
        assert spark.conf.getAll == original_conf
    assert counts._jdf.rdd().getNumPartitions() == 2
    assert counts.sparkSession is spark


def test_retained_result_is_readable_after_workspace_closes(spark):
    with Workspace(spark) as work:
        saved = work.save(spark.range(5), total=F.sum("id"))
        assert (work.count(saved), work.measure(saved, "total")) == (5, 10)
        retained = work.keep(saved)
    assert retained.count() == 5


def test_release_does_not_delete_external_tables(spark, work, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    table = spark.read.parquet(str(tmp_path / "table"))
    work.release(table)
    assert table.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_loop_partition_count_scales_with_graph_size():
    sizes = [0, 50_000, 10**6, 10**9, 10**12]
    assert [loop_partitions(n, cores=8) for n in sizes] == [2, 5, 8, 500, 70_710]


def test_loop_recovers_from_loss_of_cached_blocks_and_shuffle_files(
    spark, work, monkeypatch
):
    checkpoint, losses = work.cut, []

    def checkpoint_with_executor_loss(state, **metrics):
        checkpointed = checkpoint(state, **metrics)
        losses.append(simulate_executor_loss(spark))
        return checkpointed

    monkeypatch.setattr(work, "cut", checkpoint_with_executor_loss)
    adjacency = {"A": ["B", "C"], "B": ["A", "Nowhere"], "C": ["A"]}
    ranking, _ = rank_converged(make_link_graph(spark, adjacency), work)
    assert collect_by_title(ranking, "rank") == pytest.approx(
        settled_ranks(adjacency), rel=1e-3
    )
    assert len(losses) > 2 and all(losses)


def test_hot_keys_are_spread_evenly_across_partitions(spark, work):
    n_rows = 2 * skew.MIN_SEARCH_ROWS
    with work.looping(n_rows, {"spark.sql.shuffle.partitions": "16"}):
        join_side = skew.PartitionedJoinSide.partition(
            make_skewed_df(spark, n_rows), "key", n_rows, work
        )
        partition_sizes = [
            n for _, n in join_side.rows.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 2 * n_rows / 16


def test_per_task_sketches_are_merged_in_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "SKETCHES_PER_MERGE", 2)
    counts = skew.frequent_values(make_skewed_df(spark, 3000).dropna(), col("key"), 4)
    assert (
        "SinglePartition" not in counts._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(counts.filter("n > 100").collect()) == {None: 2500, 0: 1000}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 300)
    lookup = frame(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key BIGINT, name STRING"
    )
    assert len(skew.HotKeySalts.find(df, "key").counts) == 2
    salted = skew.skew_lookup_join(df, lookup, "key", how)
    assert Counter(salted.collect()) == Counter(df.join(lookup, "key", how).collect())


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 240).withColumnRenamed("row", "other")
    joined = skew.skew_many_to_many_join(left, right, "key")
    assert Counter(joined.collect()) == Counter(left.join(right, "key").collect())
    partition_sizes = [
        n for _, n in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_positions_are_consecutive_across_partitions(spark, work, as_if_large):
    df = make_skewed_df(spark, 600).fillna(-1)
    global_positions = ordering.with_position(df, [desc("row")], work)
    assert {r.row: r.position for r in global_positions.collect()} == {
        n: 600 - n for n in range(600)
    }
    group_positions = ordering.with_position(df, ["row"], work, within=["key"])
    assert {r.row: r.position for r in group_positions.collect()} == {
        n: n // 3 + 1 if n % 3 == 0 else n // 6 + 1 if n % 6 == 1 else 1
        for n in range(600)
    }


def test_previous_value_is_forward_filled_across_partitions_but_not_groups(
    spark, work, as_if_large
):
    rows = [(n // 380, n, n if n in (3, 5) else None) for n in range(400)]
    rows = frame(spark, rows, "key INT, row INT, value INT")
    filled = ordering.with_previous(rows, "value", ["row"], work, within=["key"])
    assert {r.row: r.previous for r in filled.collect()} == {
        n: None if n <= 3 or n >= 380 else 3 if n <= 5 else 5 for n in range(400)
    }


def test_size_estimate_stays_bounded_across_repeated_self_joins(spark, work):
    state = spark.range(3)
    with work.looping(3):
        for _ in range(16):
            state = work.cut(state.join(state.toDF("id"), "id"))
            assert estimated_bytes(state).bit_length() <= MAX_ESTIMATE_BITS
    assert work.count(state) == 3
