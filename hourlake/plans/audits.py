"""Audits for silent load problems: malformed lines, undeclared fields and incomplete days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.functions.payload import with_column_evaluated_once
from hourlake.schema import EVENT_SCHEMA
from hourlake.sources.lines import (
    is_valid,
    is_malformed,
    parse_lines,
    collect_source_days,
)
from hourlake.sources.tables import PartitionedTable
from hourlake.sources.warehouse import RAW, Warehouse


def quarantine_bad_lines(warehouse: Warehouse, lines: DataFrame) -> PartitionedTable:
    """Quarantine malformed lines unchanged, with a rejection reason. `lines` must cover whole days.

    Each day's partition is overwritten, so reruns are idempotent and a repaired day's quarantine is cleared.
    """
    malformed = parse_lines(lines, with_payload=False).filter(is_malformed())
    rejected = malformed.select(*lines.columns, F.col("verdict").alias("reason"))
    table = warehouse.partitioned(
        RAW, "quarantine", rejected.schema, ["source_date"], cluster_by=["source_hour"]
    )
    existing_partitions = set(table.partitions())
    if existing_partitions:
        existing_partitions &= set(table.partitions_of(lines))
    table.replace(rejected, existing_partitions)
    return table


def unknown_fields(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Report schema drift: undeclared keys in valid lines, at the top level and in the declared structs."""
    structs = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, StructType)
    }
    undeclared = F.concat(
        _undeclared_keys("root", F.map_keys("fields"), schema),
        *(
            _undeclared_keys(name, F.json_object_keys(F.col("fields")[name]), struct)
            for name, struct in structs.items()
        ),
    )
    parsed = with_column_evaluated_once(
        lines.select("source_date", "line"),
        "fields",
        F.from_json("line", "map<string, string>"),
    )
    # Most lines have no undeclared keys, so run the full validation only on those that do.
    candidates = (
        with_column_evaluated_once(parsed, "found", undeclared)
        .filter(F.size("found") > 0)
        .drop("fields")
    )
    valid_lines = parse_lines(candidates, with_payload=False, schema=schema).filter(
        is_valid()
    )
    keys = valid_lines.select("source_date", F.inline("found"))
    return keys.groupBy("parent", "field_name").agg(
        F.count("*").alias("line_count"),
        F.min("source_date").alias("first_date"),
        F.max("source_date").alias("last_date"),
    )


def _undeclared_keys(parent: str, actual_keys: Column, schema: StructType) -> Column:
    names = F.array_except(actual_keys, F.lit(schema.names))
    keys = F.transform(
        names,
        lambda name: F.struct(F.lit(parent).alias("parent"), name.alias("field_name")),
    )
    return F.coalesce(keys, F.array())


def reconcile_loads(lines: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile each source day's valid lines with its stored rows by comparing row counts per ID.

    The two sides are unioned and aggregated rather than joined, so null IDs match and hot IDs cause no skew.
    """
    expected = parse_lines(
        lines.select("source_date", "line"), with_payload=False
    ).select(
        "source_date",
        "id",
        is_valid().cast("int").alias("expected"),
        F.lit(0).alias("stored"),
    )
    stored = raw_df.filter(
        F.col("source_date").isin(collect_source_days(lines))
    ).select("source_date", "id", F.lit(0).alias("expected"), F.lit(1).alias("stored"))
    id_counts = (
        expected.unionByName(stored)
        .groupBy("source_date", "id")
        .agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    )
    count_diff = F.col("expected") - F.col("stored")
    daily_totals = id_counts.groupBy("source_date").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
    )
    status = (
        F.when((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0), "match")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .otherwise("differs")
    )
    return daily_totals.withColumn("status", status)
