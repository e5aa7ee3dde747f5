"""Physical plans: no Python row functions, pushdown to the scan, and no
shuffle or all-pairs join where the design rules them out.
"""

import os
import re

import pytest
from pyspark.sql import functions as F

from skein.operators import ids, organize
from skein.plans import members, messages, numbers, orders, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        orders.order_amounts, orders.user_order_totals, orders.orders_without_product, orders.validate_order_rows,
        messages.message_days, messages.daily_message_counts, messages.billing_daily_amounts, messages.offset_gaps,
        messages.partition_lag, messages.log_partition_summary, messages.top_message_keys,
        numbers.parse_integer_lines, numbers.top_ten, members.group_distinct_count, members.approx_group_distinct,
        text.word_count, text.token_rows, text.dense_line_ids, text.line_offsets, text.hourly_line_counts,
        text.token_file_counts, text.duplicate_line_counts,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, small, capsys, job):
    p = plan(job(spark, small), capsys)
    assert not any(n in p for n in PYTHON_NODES), p


def test_filters_and_columns_reach_the_scan(spark, small, capsys):
    p = plan(messages.billing_daily_amounts(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,billing)]" in p
    assert "append_time" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_binning_and_unique_ids_do_not_shuffle(spark, capsys):
    df = spark.range(100).select(F.col("id").cast("string").alias("t"))
    assert "Exchange" not in plan(organize.bin_rows(df, "t", ["1", "2"]), capsys)
    assert "Exchange" not in plan(ids.unique_ids(df), capsys)


def test_top_k_is_take_ordered(spark, capsys):
    df = spark.range(1000)
    assert "TakeOrderedAndProject" in plan(organize.top_k(df, [F.col("id").desc()], 10), capsys)


def test_running_positions_broadcast_only_edge_carries(spark, small, capsys):
    p = plan(orders.orders_grouped_by_product(spark, small).transform(lambda d: d), capsys)
    assert "Scan parquet" in p
    from skein.operators.running import running_positions

    df = spark.range(1000).select((F.col("id") % 7).alias("g"), "id")
    p = plan(running_positions(df, ["g"], ["id"]), capsys)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_line_offsets_shuffle_rows_once(spark, small, capsys):
    lines = spark.read.parquet(os.path.join(small, "timed_lines.parquet"))
    p = plan(ids.line_offsets(lines), capsys)
    assert "RangePartitioning" not in p
    nodes = p.split("\n\n(")
    moving_lines = [n for n in nodes if n.split("\n")[0].split(") ", 1)[-1].startswith("Exchange") and "line#" in n]
    assert len(moving_lines) == 1


def test_dense_ids_never_gather_rows_in_one_partition(spark, small, capsys):
    from pyspark.sql import functions as F

    from skein.operators.ids import dense_ids

    lines = spark.read.parquet(os.path.join(small, "timed_lines.parquet"))
    p = plan(dense_ids(lines, [F.col("line"), F.col("file_path"), F.col("line_no")]), capsys)
    nodes = p.split("\n\n(")
    single = [n for n in nodes if "SinglePartition" in n.split("\n")[0] or ("Exchange" in n.split("\n")[0] and "SinglePartition" in n)]
    assert all("line#" not in n for n in single)
