"""Tests that estimates stay within their stated error bounds relative to exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourlake.plans.staging import read_events
from hourlake.reports import estimates, queries
from hourlake.session import session_settings
from tests.support import make_raw_row, collect_dicts, collect_tuples, write_data_folder


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_daily_uniques(spark, data_dir):
    exact_df = (
        read_events(spark, data_dir)
        .groupBy("event_date")
        .agg(
            F.count("*"), F.count_distinct("actor_login"), F.count_distinct("repo_name")
        )
    )
    for approx_row, exact_row in zip(
        collect_tuples(queries.approx_daily_uniques(spark, data_dir)),
        collect_tuples(exact_df),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert_close(approx_row[2], exact_row[2])
        assert_close(approx_row[3], exact_row[3])


def test_merged_summaries(spark, data_dir):
    exact_rows = collect_tuples(queries.activity_rollup(spark, data_dir))
    for approx_row, exact_row in zip(
        collect_tuples(queries.mergeable_unique_summaries(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert_close(approx_row[4], exact_row[4])


def test_distinct_estimates_ignore_null_login_and_count_empty_login(spark, tmp_path):
    rows = [
        make_raw_row(login=None),
        make_raw_row(type="ForkEvent", actor={"login": ""}, at="2026-04-01T00:00:00"),
    ]
    data_dir = write_data_folder(tmp_path, raw_events=rows)
    assert collect_tuples(
        queries.approx_daily_uniques(spark, data_dir), "approx_actors"
    ) == [(0,), (1,)]
    overall_df = queries.mergeable_unique_summaries(spark, data_dir).filter(
        "grain = 'all'"
    )
    assert collect_tuples(overall_df, "event_type", "approx_actors") == [
        ("ForkEvent", 1),
        ("PushEvent", 0),
        (None, 1),
    ]


def test_quantiles(spark, data_dir):
    counts_by_type = defaultdict(list)
    events = read_events(spark, data_dir).dropna(subset="actor_login")
    actor_days = Counter(
        collect_tuples(events, "event_type", "actor_login", "event_date")
    )
    for (event_type, *_), count in actor_days.items():
        counts_by_type[event_type].append(count)
    rows = collect_dicts(queries.approx_actor_quantiles(spark, data_dir))
    assert len(rows) == len(counts_by_type)
    for row in rows:
        values = counts_by_type[row["event_type"]]
        assert (row["actor_days"], row["max_events"]) == (len(values), max(values))
        for percentile in (50, 90, 99):
            estimate, rank = row[f"p{percentile}"], percentile / 100
            assert sum(value < estimate for value in values) <= (rank + 0.002) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (rank - 0.002) * len(
                values
            )


def assert_heavy_hitters(events):
    actual = {
        (dimension, name): metrics
        for dimension, name, *metrics in collect_tuples(estimates.heavy_hitters(events))
    }
    total = events.count()
    for dimension, column in {"actor": "actor_login", "repo": "repo_name"}.items():
        exact_counts = dict(
            events.groupBy(column)
            .count()
            .dropna()
            .filter(F.col("count") >= 0.004 * total)
            .collect()
        )
        assert {name for dim, name in actual if dim == dimension} <= exact_counts.keys()
        for name, count in exact_counts.items():
            if count >= 0.005 * total or (dimension, name) in actual:
                assert actual[dimension, name] == [
                    pytest.approx(count, abs=0.001 * total),
                    total,
                ]


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(read_events(spark, data_dir))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 5, "just in")
        .when(bucket < 8, "out")
        .when(bucket >= 300, F.col("id").cast("string"))
    )
    events = spark.range(600_000, numPartitions=7).select(
        name.alias("actor_login"), F.lit("only").alias("repo_name")
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "31"},
    ):
        assert_heavy_hitters(events)


def test_sampling_is_deterministic_and_unbiased_for_duplicates(spark, tmp_path):
    rows = [make_raw_row()] * 5000 + [
        make_raw_row(str(n), "ForkEvent") for n in range(5000)
    ]
    data_dir = write_data_folder(tmp_path, raw_events=rows)
    sample = collect_tuples(queries.sampled_type_shares(spark, data_dir))
    assert [estimated for _, _, estimated, _ in sample] == [
        10 * sampled for _, sampled, _, _ in sample
    ]
    assert all(
        abs(sampled - 500) <= 3 + 1.5 * math.sqrt(5000) for _, sampled, _, _ in sample
    )
    assert sum(share for *_, share in sample) == pytest.approx(100)
    repartitioned_dir = tmp_path / "relaid"
    spark.read.parquet(f"{data_dir}/raw_events.parquet").repartition(3).write.parquet(
        f"{repartitioned_dir}/raw_events.parquet"
    )
    assert (
        collect_tuples(queries.sampled_type_shares(spark, str(repartitioned_dir)))
        == sample
    )
    assert (
        collect_tuples(queries.sampled_type_shares(spark, data_dir, seed=1)) != sample
    )
    assert (
        collect_tuples(
            queries.sampled_type_shares(spark, data_dir, fraction=1), "sampled_events"
        )
        == [(5000,)] * 2
    )
