"""Tests for raw table schema evolution and catalog descriptions. The edge-case input lines are synthetic."""

from datetime import date

import pytest

from hourlake import descriptions
from hourlake.plans import marts, queries
from hourlake.plans.audits import unknown_fields
from hourlake.plans.dictionary import build_data_dictionary, published_relations
from hourlake.plans.loading import load_day
from hourlake.plans.maintenance import compact, merge_events
from hourlake.plans.staging import publish_staging, read_events
from hourlake.schema import EVENT_SCHEMA, with_fields
from hourlake.session import create_local_df
from hourlake.sources.lines import VALID, WRONG_TYPE, parse_lines
from hourlake.streaming import ingest
from tests.support import (
    DAY,
    event_line,
    list_data_files,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    collect_dicts,
    reopen_warehouse,
    collect_tuples,
)

EXTRA_FIELDS = {
    "version": "bigint",
    "actor.kind": "string",
    "repo.topics": "array<string>",
    "client.app.beta": "boolean",
}
SELECTED_COLUMNS = ("id", "actor.login", *EXTRA_FIELDS)
SECOND_DAY = date(2026, 3, 2)


def make_line_with_extra_fields(event_id: str) -> str:
    nested_fields = {
        "actor": {"login": "bob", "kind": 5},
        "repo": {"topics": ["a", None, 7]},
    }
    nested_fields["client"] = {"app": {"beta": True}}
    return event_line(event_id, version=2, other="dropped", **nested_fields)


def test_later_loads_populate_added_fields_without_rewriting_existing_files(
    spark, lake, warehouse, tmp_path
):
    stale_handle = warehouse.raw_table()
    stale_handle.append_events(create_raw_df(spark, [make_raw_row("old")]))
    marts.build_marts(warehouse, stale_handle.name)
    [old_file] = (path for path in list_data_files(tmp_path) if "raw" in path.parts)
    original_bytes = old_file.read_bytes()
    staging_columns = publish_staging(warehouse, stale_handle.name).columns
    for _ in range(2):
        reopen_warehouse(warehouse).raw_table().add_fields(EXTRA_FIELDS)

    write_lake_file(
        tmp_path / "lake",
        SECOND_DAY,
        0,
        [make_line_with_extra_fields("batch"), event_line(version="2")],
    )
    assert load_day(lake, stale_handle, SECOND_DAY, budget=0).status == "over_budget"
    assert load_day(lake, stale_handle, SECOND_DAY).bad_lines == 1
    write_lake_file(
        tmp_path / "lake", SECOND_DAY, 1, [make_line_with_extra_fields("stream")]
    )
    ingest.start_ingest_stream(lake, warehouse).awaitTermination()

    new_values = ("bob", 2, "5", ["a", None, "7"], True)
    expected = [
        ("batch", *new_values),
        ("old", "ada", None, None, None, None),
        ("stream", *new_values),
    ]
    assert (
        collect_tuples(
            reopen_warehouse(warehouse).raw_table().read(), *SELECTED_COLUMNS
        )
        == collect_tuples(stale_handle.read(), *SELECTED_COLUMNS)
        == expected
    )
    assert old_file.read_bytes() == original_bytes
    assert (
        spark.table(f"{warehouse.name}_staging.stage_events").columns == staging_columns
    )
    marts.build_marts(warehouse, stale_handle.name)
    assert collect_tuples(marts.trend_feed(warehouse)) == [(DAY, 3)]


def test_append_merge_and_compact_support_old_and_new_schemas(spark, warehouse):
    stale_handle = warehouse.raw_table()
    table = warehouse.raw_table()
    table.append_events(create_raw_df(spark, [make_raw_row("before")]))
    table.add_fields({"version": "bigint"})
    table.add_fields({"actor.kind": "string"})
    table.append_events(
        create_raw_df(spark, [make_raw_row("wide")]).selectExpr("*", "3L AS version")
    )
    merge_events(
        stale_handle, create_raw_df(spark, [make_raw_row("merged", login=None)])
    )
    table.append_events(create_raw_df(spark, [make_raw_row("narrow")]))
    compact(table)
    assert collect_tuples(
        table.read().selectExpr("id", "version", "actor IS NULL")
    ) == [
        ("before", None, False),
        ("merged", None, True),
        ("narrow", None, False),
        ("wide", 3, False),
    ]


@pytest.mark.parametrize(
    ("path", "kind"),
    [
        ("id", "bigint"),
        ("actor.Login", "string"),
        ("payload.ref", "string"),
        ("line", "string"),
        ("a b", "string"),
    ]
    + [
        ("source_date", "string"),
        ("seen_at", "timestamp"),
        ("labels", "map<string, string>"),
    ],
)
def test_add_fields_rejects_all_fields_if_any_is_incompatible(warehouse, path, kind):
    with pytest.raises(ValueError):
        warehouse.raw_table().add_fields({"fine": "string", path: kind})
    assert warehouse.raw_table().event_schema == EVENT_SCHEMA


def test_added_fields_are_type_checked_and_not_reported_as_unknown(spark):
    invalid_cases = [
        {"version": 1.5},
        {"version": ""},
        {"repo": {"topics": "a"}},
        {"repo": {"topics": {}}},
        {"client": []},
    ]
    valid_cases = [
        {"version": None},
        {"repo": {"topics": []}},
        {"repo": {"topics": [{"a": 1}, [2]]}},
        {"Version": "x"},
    ]
    expected_verdicts = {
        event_line(**fields): WRONG_TYPE for fields in invalid_cases
    } | {event_line(**fields): VALID for fields in valid_cases}
    lines_df = create_local_df(
        spark,
        [(DAY, line) for line in expected_verdicts],
        "source_date date, line string",
    )
    schema = with_fields(EVENT_SCHEMA, EXTRA_FIELDS)
    assert (
        dict(collect_tuples(parse_lines(lines_df, schema=schema), "line", "verdict"))
        == expected_verdicts
    )
    assert collect_tuples(unknown_fields(lines_df, schema), "field_name") == [
        ("Version",)
    ]


def test_all_columns_have_descriptions_after_rebuild_and_in_new_catalog(
    spark, warehouse
):
    warehouse.raw_table().append_events(
        create_raw_df(spark, [make_raw_row(), make_raw_row(None)])
    )
    for _ in range(3):
        marts.build_marts(warehouse, warehouse.raw_table().name)
    reopened_warehouse = reopen_warehouse(warehouse)
    publish_staging(reopened_warehouse, reopened_warehouse.raw_table().name)
    original_df, reopened_df = (
        build_data_dictionary(spark, published_relations(w, w.raw_table().name))
        for w in (warehouse, reopened_warehouse)
    )
    assert collect_tuples(original_df) == collect_tuples(reopened_df)
    assert all(row["description"] for row in collect_dicts(original_df))
    assert {("raw", "table", 2), ("stage_events", "view", 1)} < set(
        collect_tuples(original_df, "relation", "kind", "row_count")
    )


def test_data_dictionary_reflects_catalog_comments_and_updated_descriptions(
    spark, warehouse, monkeypatch
):
    def get_descriptions():
        return collect_tuples(
            build_data_dictionary(
                spark, {"daily": warehouse.mart("daily_activity").name}
            ),
            "column_name",
            "description",
        )

    warehouse.mart("daily_activity").replace(spark.range(1))
    spark.sql(
        f"ALTER TABLE {warehouse.name}_marts.daily_activity ALTER COLUMN id COMMENT 'Edited by hand'"
    )
    assert get_descriptions() == [
        ("id", "Edited by hand"),
        (None, descriptions.PUBLISHED_TABLES["daily_activity"].summary),
    ]
    updated_description = descriptions.TableDescription("It's new", {"id": "A \\ B"})
    monkeypatch.setitem(
        descriptions.PUBLISHED_TABLES, "daily_activity", updated_description
    )
    assert get_descriptions() == [("id", "A \\ B"), (None, "It's new")]


def test_data_dictionary_query_lists_types_and_checks_of_published_columns(
    spark, awkward_dir
):
    entries = {
        (row["relation"], row["column_name"]): row
        for row in collect_dicts(queries.data_dictionary(spark, awkward_dir))
    }
    events_df = read_events(spark, awkward_dir)
    for name, df in [
        ("stage_events", events_df),
        *((mart.name, mart.compute(events_df)) for mart in marts.MARTS),
    ]:
        assert [entries[name, column]["data_type"] for column in df.columns] == [
            dtype for _, dtype in df.dtypes
        ]
        assert entries[name, None]["row_count"] == df.count()
    assert (
        len(entries) == 44
        and sum(
            len(row["checks"].split(",")) for row in entries.values() if row["checks"]
        )
        == 12
    )
    assert entries["stage_events", "event_type"]["checks"] == "accepted_values,not_null"
