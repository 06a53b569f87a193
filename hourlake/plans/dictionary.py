"""Data dictionary of the published relations, read from the catalog so that it matches what SQL clients see."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.checks import Check
from hourlake.plans import marts
from hourlake.plans.quality import CHECKED_RELATIONS, CHECKS
from hourlake.plans.staging import STAGING_VIEW
from hourlake.session import create_local_df
from hourlake.sources.warehouse import STAGING, Warehouse

RAW_RELATION = "raw"

_DICTIONARY_SCHEMA = "relation string, column_name string, kind string, data_type string, checks string, description string"


def published_relations(warehouse: Warehouse, raw_table: str) -> dict[str, str]:
    """Map short names to qualified names for a raw table, the staging view and the existing marts."""
    names = {
        RAW_RELATION: raw_table,
        STAGING_VIEW: warehouse.relation(STAGING, STAGING_VIEW),
    }
    return names | {
        mart.name: table.name
        for mart in marts.MARTS
        if (table := warehouse.mart(mart.name)).exists()
    }


def build_data_dictionary(
    spark: SparkSession, relations: Mapping[str, str], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per relation, with a null `column_name`, and one per column with its data quality checks."""

    def format_rules(relation: str, column: str) -> str | None:
        matching = (
            check
            for check in checks
            if (CHECKED_RELATIONS[check.model], check.column) == (relation, column)
        )
        return ",".join(sorted(check.rule for check in matching)) or None

    entries, row_counts = [], []
    for relation, name in relations.items():
        table = spark.catalog.getTable(name)
        kind = "view" if table.tableType == "VIEW" else "table"
        entries.append((relation, None, kind, None, None, table.description))
        for column in spark.catalog.listColumns(name):
            rules = format_rules(relation, column.name)
            entries.append(
                (
                    relation,
                    column.name,
                    kind,
                    column.dataType,
                    rules,
                    column.description,
                )
            )
        row_counts.append(
            spark.table(name).agg(
                F.lit(relation).alias("relation"), F.count("*").alias("row_count")
            )
        )
    metadata = create_local_df(spark, entries, _DICTIONARY_SCHEMA).join(
        reduce(DataFrame.union, row_counts), "relation"
    )
    return metadata.select(
        "relation",
        "column_name",
        "kind",
        "row_count",
        "data_type",
        "checks",
        "description",
    )
