"""Cluster scalability tests: partition skew, query plans, shuffle and broadcast limits, and shared storage."""

import re

import pytest
from pyspark.sql.functions import lit, shiftright

from rayfold import runtime
from rayfold.operators import joins, sampling, significance, statistics, tallies
from rayfold.operators.images import (
    join_image_files,
    filter_by_path_prefix,
    get_pending_images,
    iter_pending_chunks,
)
from rayfold.operators.ordered import running_sums
from rayfold.queries import images, manifests, metrics
from rayfold.sources.images import repartition_for_decoding
from rayfold.sources.tables import read_table
from rayfold.sources.versions import Versions
from tests.helpers import (
    assert_same_rows,
    collect_by_path,
    count_files_per_scan,
    max_partition_fraction,
    get_physical_plan,
)

# With 8 balanced partitions, each holds 0.125 of the rows. An unsalted hot key puts more than a third in one.
MAX_PARTITION_FRACTION = 0.2


def _make_skewed_df(spark, hot_key_expr="'hot'"):
    """Return a single-partition DataFrame in which a third of the rows share one hot key."""
    return spark.range(90_000, numPartitions=1).selectExpr(
        f"IF(id % 3 = 0, {hot_key_expr}, string(id)) AS key"
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("how", "hot"),
    [
        ("inner", "'1'"),
        ("left", "'1'"),
        ("left", "NULL"),
        ("left_semi", "'1'"),
        ("left_anti", "'hot'"),
    ],
)
def test_skew_join_distributes_hot_key_across_partitions(spark, how, hot):
    df = _make_skewed_df(spark, hot)
    lookup = spark.range(1, 90_000, 2).selectExpr("string(id) AS key", "id")
    joined = joins.skew_join(df, lookup, "key", how)
    assert (
        max_partition_fraction(joined)
        < MAX_PARTITION_FRACTION
        < 1 / 3
        < max_partition_fraction(df.join(lookup, "key", how))
    )
    assert_same_rows(joined, df.join(lookup, "key", how))


def test_skew_join_stays_balanced_when_salted_side_is_broadcastable(spark):
    lookup = spark.range(2_000_000, numPartitions=1).selectExpr("string(id) AS key")
    assert (
        max_partition_fraction(
            joins.skew_join(
                _make_skewed_df(spark, "'1'"), lookup, "key", rows_per_task=100
            )
        )
        < MAX_PARTITION_FRACTION
    )


@pytest.mark.usefixtures("cluster_like")
def test_running_sums_distributes_single_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("group_no", lit(None).cast("int"))
    totals = running_sums(
        df, ["group_no"], shiftright("id", 6), ["id"], {"total": "id"}
    )
    assert (
        totals.filter("total = id * (id + 1) DIV 2 AND group_size = 20000").count()
        == 20_000
    )
    assert max_partition_fraction(totals.filter("total >= 0")) < MAX_PARTITION_FRACTION


def _make_tied_scores(spark):
    """Return 20,000 score pairs for one labelled finding, with all of the run's scores tied."""
    return spark.range(20_000).selectExpr(
        "id DIV 20000 AS group_no",
        "array(double(id % 2)) AS targets",
        "array(id / 20000) AS baseline_scores",
        "array(0.3D) AS scores",
    )


@pytest.mark.usefixtures("cluster_like")
def test_paired_ranking_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(significance, "CELLS_PER_TASK", 10_000)
    pairs = _make_tied_scores(spark)
    plan = get_physical_plan(
        significance.paired_auc_difference(pairs, pairs.select("group_no").distinct())
    )
    cell_exchanges = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange\n.*target#", node)
    ]
    assert len(cell_exchanges) == 2 and all(
        ", 28), REPARTITION_BY_NUM" in node for node in cell_exchanges
    )


@pytest.mark.usefixtures("cluster_like")
def test_paired_ranking_distributes_tied_scores_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(significance, "MAX_BLOCK_CELLS", 50)
    ranked = significance._rank_paired_scores(
        _make_tied_scores(spark), ["group_no"], 8, may_crowd=True
    )
    assert ranked.filter("outranked = 5000").count() == 20_000
    assert (
        max_partition_fraction(ranked.filter("outranked > 0")) < MAX_PARTITION_FRACTION
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_semi_join_broadcasts_keys_only_below_threshold(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    matched = joins.semi_join(spark.range(1000), spark.range(0, 2000, 10))
    assert join in get_physical_plan(matched)
    assert matched.count() == 100


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "query", [metrics.pair_predictions, metrics.roc_auc, manifests.shuffle_epochs]
)
def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    monkeypatch.setattr(tallies, "MAX_TASK_ROWS", 0)
    result = query(spark, awkward_dir)
    before = result.toArrow()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keySet().mkString(" ").split())
    )[-2:]:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    assert_same_rows(result, before)


def test_only_large_groups_use_distributed_sort(spark, monkeypatch):
    df = _make_skewed_df(spark, "NULL")
    assert tallies.build_large_group_predicate(df, ["key"]) is False
    monkeypatch.setattr(tallies, "MAX_TASK_ROWS", 1)
    assert df.filter(tallies.build_large_group_predicate(df, ["key"])).count() == 30_000
    monkeypatch.setattr(tallies, "MAX_TASK_ROWS", 0)
    assert tallies.build_large_group_predicate(df, ["key"]) is True


@pytest.mark.parametrize("pick", [sampling.limit_images, sampling.sample_images])
@pytest.mark.parametrize("n_files", [1, 50, 4990])
def test_prefiltering_large_table_selects_same_files(spark, monkeypatch, pick, n_files):
    paths = spark.range(5000).selectExpr("md5(string(id)) AS image_path")
    expected = collect_by_path(pick(paths, n_files))
    monkeypatch.setattr(sampling, "MAX_MERGED_PATHS", 10)
    assert (
        collect_by_path(pick(paths, n_files)) == expected and len(expected) == n_files
    )


@pytest.mark.parametrize(
    "pick",
    [
        lambda files: sampling.sample_images(files, 3),
        lambda files: get_pending_images(files, files.filter("id > 2")),
    ],
    ids=["sample", "new"],
)
def test_small_image_selection_scans_only_matching_files(
    spark, tmp_path, monkeypatch, pick
):
    monkeypatch.setattr(sampling, "MAX_MERGED_PATHS", 10)
    df = spark.range(200, numPartitions=20).selectExpr(
        "id", "string(id) AS image_path", "X'00' AS file_bytes"
    )
    df.write.parquet(f"{tmp_path}/table")
    selected = pick(
        spark.read.parquet(f"{tmp_path}/table")
        .repartition(4, "image_path")
        .withColumn("extra", lit(1))
    )
    assert len(selected.collect()) == 3
    assert sorted(count_files_per_scan(selected, "file_bytes")) in ([1], [2], [3])


@pytest.fixture
def image_table(spark, tmp_path):
    """Return a table of 200 dummy images stored in 20 Parquet files."""
    df = spark.range(200, numPartitions=20).selectExpr(
        "string(id) AS image_path", "X'00' AS file_bytes"
    )
    df.write.parquet(f"{tmp_path}/images")
    return spark.read.parquet(f"{tmp_path}/images")


def _find_image_exchanges(df):
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if re.match(r"\s*\(\d+\) \w*Exchange\n.*file_bytes", node)
    ]


@pytest.mark.usefixtures("cluster_like")
def test_small_manifest_join_does_not_shuffle_images(spark, image_table):
    joined = join_image_files(
        spark.range(195, 205).selectExpr("string(id) AS image_path"), image_table
    )
    assert not _find_image_exchanges(
        joined
    ) and "SinglePartition" not in get_physical_plan(joined)
    assert [row.has_file for row in sorted(joined.collect())] == [True] * 5 + [None] * 5


@pytest.mark.usefixtures("cluster_like")
def test_large_manifest_join_prefilters_images_and_sizes_shuffle_by_bytes(
    spark, image_table, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("rayfold.operators.images._SHUFFLED_BYTES_PER_TASK", 200)
    manifest = spark.range(195, 205).selectExpr("string(id) AS image_path")
    joined = join_image_files(manifest, image_table)
    (exchange,) = _find_image_exchanges(joined)
    assert f", {runtime.estimate_scan_bytes(image_table) // 200})" in exchange
    assert joins.bloom_filter_by_keys(image_table, manifest, "image_path").count() == 5
    assert [row.has_file for row in sorted(joined.collect())] == [True] * 5 + [None] * 5


@pytest.mark.usefixtures("cluster_like")
def test_image_join_distributes_hot_key_across_partitions(spark, image_table):
    joined = join_image_files(
        _make_skewed_df(spark, "'1'").toDF("image_path"), image_table
    )
    assert joined.count() == 90_000 and joined.filter("has_file").count() == 30_133
    assert max_partition_fraction(joined.filter("has_file")) < MAX_PARTITION_FRACTION


@pytest.mark.usefixtures("cluster_like")
def test_fully_pending_files_skip_join(spark, image_table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    chunks = list(
        iter_pending_chunks(
            image_table, image_table.filter("image_path < 45"), images_per_part=30
        )
    )
    assert sorted(
        int(row.image_path) for chunk in chunks for row in chunk.collect()
    ) == list(range(45, 200))
    assert (
        len(chunks) >= 5
        and sum("Exchange" in get_physical_plan(chunk) for chunk in chunks) == 1
    )


def test_repartition_for_decoding_shuffles_only_underpartitioned_input(spark):
    n_cores = spark.sparkContext.defaultParallelism
    underpartitioned, well_partitioned = (
        spark.range(1000, numPartitions=n).toDF("image_path") for n in (1, n_cores + 1)
    )
    assert repartition_for_decoding(underpartitioned).rdd.getNumPartitions() == n_cores
    assert repartition_for_decoding(well_partitioned) is well_partitioned


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(
        statistics.compute_image_stats(
            filter_by_path_prefix(
                read_table(spark, tiny_dir, "image_files"), "xray/train/"
            )
        )
    )
    assert "StringStartsWith(image_path,xray/train/)" in plan
    assert "ReadSchema: struct<image_path:string,file_bytes:binary>" in plan
    plan = get_physical_plan(metrics.best_epoch(spark, tiny_dir))
    assert "EqualTo(phase,valid)" in plan and "finding_aucs" not in plan


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "query",
    [
        manifests.policy_label_effects,
        manifests.split_label_distribution,
        manifests.shuffle_epochs,
        manifests.assign_batches,
        images.audit_image_tree,
        metrics.batch_auc_gap,
        metrics.approx_roc_auc,
        metrics.running_means,
        metrics.pair_predictions,
        metrics.threshold_sweep,
        metrics.subgroup_metrics,
        metrics.select_and_test,
    ],
)
def test_plans_avoid_cartesian_products_and_single_partition_stages(
    spark, tiny_dir, query, monkeypatch
):
    monkeypatch.setattr(tallies, "MAX_TASK_ROWS", 0)
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython|BroadcastExchange",
        plan,
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="the settings has more than 5 rows"):
        runtime.collect_bounded(spark.range(6), 5, "the settings")


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir, second_dir = (runtime.create_scratch_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(spark, "job")


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), Versions(
        spark, str(tmp_path)
    ).publish():
        with Versions(spark, str(tmp_path)).publish() as committed_dir:
            pass
    assert Versions(spark, str(tmp_path)).folders == {0: committed_dir}
