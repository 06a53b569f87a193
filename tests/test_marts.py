"""Tests for staging, the marts and their data quality checks, using hand-computed expected values."""

from datetime import date

import pytest

from hourlake.operators.checks import NOT_NULL, UNIQUE, Check, check_report
from hourlake.plans import marts, queries
from hourlake.plans.quality import CHECKS, ChecksFailed, run_checks
from hourlake.plans.staging import read_events
from hourlake.schema import TYPE_COUNTERS
from hourlake.session import create_local_df
from tests.support import (
    plan_of,
    create_raw_df,
    make_raw_row,
    collect_dicts,
    create_staged_df,
    collect_tuples,
)


def populate_warehouse(warehouse, rows):
    table = warehouse.raw_table()
    table.append_events(create_raw_df(warehouse.spark, rows))
    marts.build_marts(warehouse, table.name)
    return warehouse


def test_staging_drops_only_rows_with_null_id_type_or_timestamp(spark):
    minimal_row = make_raw_row("", "", login=None, repo=None, public=False)
    rows = [
        make_raw_row(id=None),
        make_raw_row(type=None),
        make_raw_row(at=None),
        minimal_row,
    ]
    assert collect_tuples(
        create_staged_df(spark, rows),
        "event_id",
        "event_type",
        "actor_login",
        "repo_id",
        "public",
    ) == [("", "", None, None, False)]


def test_time_dimensions_are_in_utc(spark):
    times = [
        "1969-12-31T23:59:59.999999Z",
        "2026-01-06T23:30:00-02:00",
        "2026-03-07T23:59:59Z",
        "2026-03-08T05:30:00Z",
    ]
    events_df = create_staged_df(spark, [make_raw_row(at=time) for time in times])
    assert collect_tuples(
        events_df, "event_date", "event_hour", "event_day_of_week"
    ) == [
        (date(1969, 12, 31), 23, 4),
        (date(2026, 1, 7), 1, 4),
        (date(2026, 3, 7), 23, 7),
        (date(2026, 3, 8), 5, 1),
    ]


def test_rolling_average_window_spans_rows_not_calendar_days(spark):
    days = [1, 2, 3, 4, 5, 6, 7, 20]
    rows = [
        make_raw_row(at=f"2026-01-{day:02}T00:00:00")
        for total, day in enumerate(days, 1)
        for _ in range(total)
    ]
    daily_df = marts.daily_activity(create_staged_df(spark, rows)).orderBy("event_date")
    assert [row["total_events_7d_avg"] for row in collect_dicts(daily_df)] == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]


def test_daily_activity_counts_duplicates_renamed_logins_and_other_event_types(spark):
    rows = [make_raw_row(type="DeleteEvent")] * 3 + [
        make_raw_row(type="pushevent", login="Ada", repo=None)
    ]
    [daily_row] = collect_dicts(marts.daily_activity(create_staged_df(spark, rows)))
    assert (
        daily_row["total_events"],
        daily_row["unique_actors"],
        daily_row["unique_repos"],
    ) == (4, 2, 1)
    assert {daily_row[counter] for counter in TYPE_COUNTERS} == {0}


@pytest.mark.parametrize(
    ("counts", "shares"),
    [
        ((1, 1, 1), [33.33] * 3),
        ((1, 799), [0.13, 99.88]),
        ((201, 19_799), [1.01, 99.0]),
    ],
)
def test_percentages_are_rounded_half_up_independently(spark, counts, shares):
    counts_df = create_local_df(
        spark, [(count,) for count in counts], "event_count bigint"
    )
    assert [
        share
        for (share,) in collect_tuples(
            marts.with_share_of_total(counts_df), "pct_of_total"
        )
    ] == shares


def test_marts_and_feeds_are_sorted(spark, sample_dir):
    def collect_columns(query, *columns):
        return [
            tuple(row[column] for column in columns)
            for row in collect_dicts(query(spark, sample_dir))
        ]

    for query in (queries.daily_activity, queries.trend_feed):
        assert (dates := collect_columns(query, "event_date")) == sorted(dates)
    for query in (queries.event_type_summary, queries.distribution_feed):
        assert (counts := collect_columns(query, "event_count")) == sorted(
            counts, reverse=True
        )
    assert (
        day_hours := collect_columns(
            queries.hourly_activity, "event_day_of_week", "event_hour"
        )
    ) == sorted(day_hours)


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_mart_uses_single_scan_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, mart
):
    plan = plan_of(mart.compute(read_events(spark, sample_dir)))
    assert plan.count("ReadSchema") == 1
    assert "IsNotNull(created_at)" in plan
    assert "payload" not in plan and "avatar_url" not in plan


def test_marts_share_one_scan_of_small_files_with_identical_results(
    spark, warehouse, awkward_dir, monkeypatch
):
    raw_table = warehouse.attach_raw_files(f"{awkward_dir}/raw_events.parquet")
    scans = []
    original_tallies = marts.tallies
    monkeypatch.setattr(
        marts,
        "tallies",
        lambda df, targets: scans.append(len(targets)) or original_tallies(df, targets),
    )

    def build_and_collect(small_file_bytes: int) -> list:
        monkeypatch.setattr(marts, "_SMALL_FILE_BYTES", small_file_bytes)
        marts.build_marts(warehouse, raw_table)
        return [collect_tuples(mart.read(warehouse)) for mart in marts.MARTS]

    assert build_and_collect(2**30) == build_and_collect(1)
    assert scans == [3, 1, 1, 1]


def test_rebuild_fully_overwrites_previous_build(spark, warehouse):
    populate_warehouse(warehouse, [make_raw_row(type="ForkEvent")])
    other_table = warehouse.raw_table(name="other")
    other_table.append_events(
        create_raw_df(spark, [make_raw_row(at="2026-04-01T01:00:00")] * 2)
    )
    marts.build_marts(warehouse, other_table.name)
    assert collect_tuples(marts.distribution_feed(warehouse)) == [("PushEvent", 2)]
    assert collect_tuples(marts.published_totals(warehouse), "row_count", "events") == [
        *[(1, 2)] * 3,
        (2, 2),
    ]
    assert (
        spark.catalog.getTable(f"{warehouse.name}_staging.stage_events").tableType
        == "VIEW"
    )


def test_duplicates_and_unknown_types_only_warn(warehouse):
    report_df = run_checks(
        populate_warehouse(warehouse, [make_raw_row(type="pushevent")] * 3)
    )
    assert report_df.count() == 12
    assert collect_tuples(
        report_df.filter("status != 'pass'"), "check_name", "failures", "status"
    ) == [
        ("accepted_values", 1, "warn"),
        ("unique", 1, "warn"),
    ]


def test_check_error_raises_after_all_checks_run_and_preserves_marts(warehouse):
    daily_table = populate_warehouse(warehouse, [make_raw_row()]).mart(marts.DAILY.name)
    daily_table.replace(daily_table.read().union(daily_table.read()))
    with pytest.raises(ChecksFailed, match="unique on daily.event_date") as exc_info:
        run_checks(warehouse)
    assert (
        sorted(row.status for row in exc_info.value.report) == ["error"] + ["pass"] * 11
    )
    assert daily_table.read().count() == 2


def test_nulls_fail_only_the_not_null_check(spark):
    df = create_local_df(spark, [(None,), (None,), ("a",)], "value string")
    report_df = check_report(
        {"rows": df}, [Check("rows", "value", NOT_NULL), Check("rows", "value", UNIQUE)]
    )
    assert collect_tuples(report_df, "check_name", "failures", "status") == [
        ("not_null", 2, "error"),
        ("unique", 0, "pass"),
    ]
    assert collect_tuples(
        check_report({"rows": df}, [Check("rows", "value", NOT_NULL)]), "failures"
    ) == [(2,)]


def test_staging_checks_share_one_scan(spark, sample_dir):
    checks = [check for check in CHECKS if check.model == "staging"]
    assert (
        plan_of(
            check_report({"staging": read_events(spark, sample_dir)}, checks)
        ).count("ReadSchema")
        == 1
    )
