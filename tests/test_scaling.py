"""Skew-resistant windows and joins match native Spark results and spread hot keys across tasks."""

import shutil

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    make_transactions_df,
)
from tillwise import settings
from tillwise.operators import rankings
from tillwise.plans.catalog import all_queries
from tillwise.scaling import slices as slicing
from tillwise.scaling.joins import (
    join_lookup,
    materialize_if_broadcastable,
    null_safe_join,
    salted_join,
)
from tillwise.scaling.quantiles import doubled_medians, ntile_at_position, with_ntiles
from tillwise.scaling.slices import Ordering, sample_predicate
from tillwise.scaling.windows import sliced_windows

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: half share a hot key, a sixth have a null key, and half tie on ``at``."""
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 'it''s \"hot\"', if(id % 3 = 0, NULL, string(id % 2001))) AS g",
        "if(id % 4 < 2, 500, pmod(hash(id), 1000)) AS at",
        "if(id % 11 = 0, NULL, pmod(hash(id, 1), 200) - 50) AS v",
    )


def assert_equal_columns(df, **expected_exprs):
    comparison_df = df.selectExpr(
        *[f"{name} <=> {sql} AS {name}" for name, sql in expected_exprs.items()]
    )
    assert comparison_df.selectExpr(
        "count(*)", *[f"every({name})" for name in expected_exprs]
    ).first() == (
        ROW_COUNT,
        *[True] * len(expected_exprs),
    )


def largest_task_share(df, required_col):
    partition_ids = df.select(
        spark_partition_id().alias("task"), required_col
    ).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@pytest.mark.parametrize("by", [["g"], []])
@pytest.mark.parametrize("slices", [2, 7, 300])
def test_sliced_windows_match_native_on_total_order(skewed, by, slices):
    (window,) = sliced_windows(
        skewed, Ordering(by, ["v", "at", "id"]), slices_per_task=slices
    )
    result_df = window.previous(
        window.running_sums(window.positions(), total="v"), "before", "v"
    )
    partition_clause = "PARTITION BY g" if by else ""
    over_clause = f"OVER ({partition_clause} ORDER BY v, at, id)"
    assert_equal_columns(
        result_df,
        total=f"sum(v) {over_clause}",
        before=f"lag(v) {over_clause}",
        position=f"row_number() {over_clause} - 1",
        group_size=f"count(*) OVER ({partition_clause})",
    )


@pytest.mark.parametrize("slices", [7, 300])
def test_sliced_windows_match_native_with_ties(skewed, slices):
    (window,) = sliced_windows(skewed, Ordering(["g"], ["at"]), slices_per_task=slices)
    result_df = window.strictly_earlier(
        skewed, ahead=("sum", "1"), total=("sum", "v"), top=("max", "at")
    )
    over_clause = "OVER (PARTITION BY g ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_equal_columns(
        result_df,
        ahead="nullif(rank() OVER (PARTITION BY g ORDER BY at) - 1, 0)",
        total=f"sum(v) {over_clause}",
        top=f"max(at) {over_clause}",
    )


def test_slice_boundaries_stay_short_with_long_keys_and_many_slices(
    skewed, monkeypatch
):
    monkeypatch.setattr(slicing, "_MIN_ROWS_PER_TASK", ROW_COUNT // 4)
    long_key_df = skewed.withColumn("customer", expr("rpad(g, 2000, 'x')"))
    customer_window, global_window = sliced_windows(
        long_key_df,
        Ordering(["customer"], ["at", "id"]),
        Ordering([], ["at", "customer", "id"]),
        slices_per_task=1000,
    )
    for window in (customer_window, global_window):
        assert (
            len(window._slicer._cuts) > 2000
            and max(map(len, window._slicer._cuts)) < 150
        )
    assert_equal_columns(
        global_window.running_sums(
            customer_window.running_sums(long_key_df, own="v"), overall="v"
        ),
        own="sum(v) OVER (PARTITION BY customer ORDER BY at, id)",
        overall="sum(v) OVER (ORDER BY at, customer, id)",
    )


def test_subset_containing_sample_yields_same_boundaries_as_full_table(spark, skewed):
    ordering = Ordering(["g"], ["at", "id"])
    subset_df = skewed.filter(f"v = 7 OR {sample_predicate(spark, ['id'], ROW_COUNT)}")
    (full_window,) = sliced_windows(skewed, ordering)
    (subset_window,) = sliced_windows(
        skewed, ordering, size=ROW_COUNT, extract=subset_df
    )
    assert subset_df.count() < ROW_COUNT / 10
    assert subset_window._slicer._cuts == full_window._slicer._cuts != []


def test_window_analytics_match_individual_operators_with_nulls_and_duplicate_ids(
    spark,
):
    base_df = make_transactions_df(
        spark,
        transaction_id=["T", None, ""] * 20,
        customer=["Ada", "Ada", "", None] * 15,
        region=["North", "North", None] * 20,
        unit_price=[1.5, None, -2.0, 1.5, 7.25] * 12,
        timestamp=["2025-01-06 12:00:00"] * 40 + [None] * 20,
    )
    tx = base_df.union(base_df.filter("id % 7 = 0"))
    combined_rows = collect_records(rankings.window_analytics(tx).standings)
    for name, operator in {
        "revenue_rank": rankings.rank_in_group,
        "running_revenue": rankings.running_revenue,
        "revenue_quartile": rankings.revenue_quartiles,
        "prev_revenue": rankings.previous_purchase,
    }.items():
        actual = [{"id": row["id"], name: row[name]} for row in combined_rows]
        assert_same_rows(actual, collect_records(operator(tx).select("id", name)))


def test_sliced_windows_spread_hot_key_and_ties_across_tasks(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 16)
    total_order_window, tied_window = sliced_windows(
        skewed,
        Ordering(["g"], ["at", "id"]),
        Ordering(["g"], ["at"]),
        slices_per_task=128,
    )
    assert (
        largest_task_share(total_order_window.running_sums(skewed, total="v"), "total")
        < 0.13
    )
    assert (
        largest_task_share(
            tied_window.strictly_earlier(skewed, total=("sum", "v")), "total"
        )
        < 0.13
    )


@pytest.mark.parametrize("by, tiles", [([], 4), (["g"], 4), (["g"], 7)])
def test_with_ntiles_matches_native_ntile(skewed, by, tiles):
    result_df = with_ntiles(
        skewed, Ordering(by, ["v", "at", "id"]), {"a": "v", "b": "at"}, tiles
    )
    partition_clause = "PARTITION BY g" if by else ""
    assert_equal_columns(
        result_df,
        a=f"ntile({tiles}) OVER ({partition_clause} ORDER BY v, at, id)",
        b=f"ntile({tiles}) OVER ({partition_clause} ORDER BY at, id)",
    )


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_ntile_formula_matches_native_for_small_groups(spark, tiles):
    grid_df = spark.range(1, 45).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS position"
    )
    native_expr = f"ntile({tiles}) OVER (PARTITION BY size ORDER BY position)"
    comparison_df = grid_df.selectExpr(
        f"{ntile_at_position('position', 'size', tiles)} = {native_expr} AS same"
    )
    assert comparison_df.filter("NOT same").isEmpty()


def test_doubled_medians_match_native_median(skewed):
    non_null_df = skewed.filter("v IS NOT NULL")
    actual_df = doubled_medians(
        non_null_df.groupBy("g", "v").count(), ["g"], "v", "twice"
    )
    expected_df = non_null_df.groupBy("g").agg(expr("int(2 * median(v)) AS twice"))
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_broadcast_and_salted_joins_match_null_safe_join(skewed, how):
    lookup_df = skewed.groupBy("g").count().filter("count != 5")
    expected = collect_records(null_safe_join(skewed, lookup_df, ["g"], how))
    assert any(row["g"] is None for row in expected)
    assert_same_rows(
        collect_records(join_lookup(skewed, lookup_df, ["g"], how)), expected
    )
    assert_same_rows(
        collect_records(salted_join(skewed, lookup_df, ["g"], how, ["id"])), expected
    )


def test_salted_join_spreads_hot_key_across_tasks(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    joined_df = salted_join(skewed, skewed.groupBy("g").count(), ["g"], "left", ["id"])
    assert largest_task_share(joined_df, "count") < 0.2


def test_star_schema_joins_spread_hot_order_and_part_keys(
    spark, configure, typical_dir, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.files.minPartitionNum", 8)
    for table in ("region", "nation", "customer", "orders", "part"):
        shutil.copy(f"{typical_dir}/{table}.parquet", tmp_path)
    skewed_keys = {
        key: expr(f"if({key} % 2 = 0, 1, {key})") for key in ("l_orderkey", "l_partkey")
    }
    lineitem_df = spark.read.parquet(f"{typical_dir}/lineitem.parquet").withColumns(
        skewed_keys
    )
    lineitem_df.repartition(8).write.parquet(str(tmp_path / "lineitem.parquet"))
    joined_df = all_queries()["star_schema_transactions"](spark, str(tmp_path))
    assert largest_task_share(joined_df, "revenue") < 0.2


@pytest.mark.parametrize(
    "limit", [settings.BROADCAST_MAX_ROWS, settings.BROADCAST_MAX_BYTES]
)
def test_lookup_over_row_or_byte_limit_is_not_broadcast(spark, configure, limit):
    assert materialize_if_broadcastable(spark.range(100)) is not None
    configure(limit.key, 99)
    assert materialize_if_broadcastable(spark.range(100)) is None


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_detection",
        "rank_in_group",
        "transaction_window_analytics",
        "top_transactions_per_region",
        "regional_rfm_scores",
        "rule_set_segments",
        "reconcile_till_exports",
        "stream_anomaly_alerts",
    ],
)
def test_queries_match_sql_without_broadcasts(spark, configure, awkward_dir, name):
    configure(settings.BROADCAST_MAX_ROWS.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(all_queries()[name](spark, awkward_dir), name, awkward_dir)


def test_wide_lookup_size_is_checked_before_collecting(spark, configure, monkeypatch):
    configure(settings.BROADCAST_MAX_BYTES.key, 10_000)
    wide_df = spark.range(100).selectExpr(
        "id", "array(repeat(string(id), 2000)) AS names"
    )
    original_to_arrow = type(wide_df).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert materialize_if_broadcastable(wide_df) is None
    assert sum(table.nbytes for table in collected_tables) < 10_000


@pytest.mark.parametrize(
    "name",
    [
        "transaction_window_analytics",
        "trailing_customer_spend",
        "regional_rfm_scores",
        "robust_category_anomalies",
    ],
)
def test_queries_match_sql_without_slicing(spark, configure, awkward_dir, name):
    configure(settings.SLICING_MIN_ROWS.key, settings.SLICING_MIN_ROWS.default)
    assert_matches_sql(all_queries()[name](spark, awkward_dir), name, awkward_dir)
