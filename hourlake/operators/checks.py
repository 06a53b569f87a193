"""Declarative column-level data quality checks and reporting."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.shares import sum_if, weighted_count

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

PASS = "pass"
WARN = "warn"
ERROR = "error"


@dataclass(frozen=True)
class Check:
    """A data quality rule on one column of a named relation. A failed check reports its severity as its status."""

    model: str
    column: str
    rule: str
    severity: str = ERROR
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.rule not in (
            NOT_NULL,
            UNIQUE,
            ACCEPTED_VALUES,
        ) or self.severity not in (WARN, ERROR):
            raise ValueError(f"Unknown rule or severity in {self}")


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column's name in `column_name`."""
    any_null = reduce(Column.__or__, (F.col(column).isNull() for column in columns))
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(column).isNull(), column) for column in columns))
    )
    return df.filter(any_null).select(F.explode(null_columns).alias("column_name"), "*")


def is_unaccepted(column: str, accepted_values: Sequence[str]) -> Column:
    """Return whether a value is non-null and not in `accepted_values`. The not-null rule handles nulls."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(accepted_values))


def check_report(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Evaluate all checks in a single query plan, returning one row per check with its failure count and status.

    Depending on the rule, failures count null rows, distinct duplicated values, or distinct unaccepted
    values. All checks on a relation share one scan.
    """
    checks_by_model = defaultdict(list)
    for check in checks:
        checks_by_model[check.model].append(check)
    results = (
        _evaluate_checks(relations[model], model_checks)
        for model, model_checks in checks_by_model.items()
    )
    return _with_status(reduce(DataFrame.unionByName, results))


def count_candidate_violations(
    df: DataFrame, checks: Sequence[Check], weight_col: str | None = None
) -> DataFrame:
    """Count potentially failing values, returning `check` (index in `checks`), `value` (as a string) and `count`.

    Rows are weighted by `weight_col` if given, and otherwise count once.
    """
    candidates = _aggregate_candidate_violations(df, checks, weight_col)
    string_values = (F.col(name).cast("string") for name in candidates.columns[1:-1])
    return candidates.select(
        "check", F.coalesce(*string_values, F.lit("")).alias("value"), "count"
    )


def report_from_failure_counts(
    failure_counts: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Build the check report from precomputed `failures`, keyed by each check's index in `checks`."""
    results = (
        _check_result_struct(check, sum_if(F.col("check") == index, "failures"))
        for index, check in enumerate(checks)
    )
    return _with_status(
        failure_counts.agg(F.array(*results).alias("outcomes")).select(
            F.inline("outcomes")
        )
    )


def _with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    )


def _aggregate_candidate_violations(
    df: DataFrame, checks: Sequence[Check], weight_col: str | None = None
) -> DataFrame:
    """Unpivot each row into one row per check it might fail, then count by check and value."""
    columns = sorted({check.column for check in checks if check.rule != NOT_NULL})
    stack_args = []
    for index, check in enumerate(checks):
        stack_args.append(F.when(_is_candidate_violation(check), index))
        stack_args += [
            F.col(column) if column == check.column else F.lit(None)
            for column in columns
        ]
    group_cols = ["check", *(f"value_{position}" for position in range(len(columns)))]
    candidates = df.select(
        F.stack(F.lit(len(checks)), *stack_args).alias(*group_cols),
        *([weight_col] if weight_col else []),
    )
    return (
        candidates.dropna(subset="check")
        .groupBy(*group_cols)
        .agg(weighted_count(weight_col).alias("count"))
    )


def _evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    results = (
        _check_result_struct(check, _failure_count(check, F.col("check") == index))
        for index, check in enumerate(checks)
    )
    return (
        _aggregate_candidate_violations(df, checks)
        .agg(F.array(*results).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _is_candidate_violation(check: Check) -> Column:
    if check.rule == ACCEPTED_VALUES:
        return is_unaccepted(check.column, check.accepted)
    return (
        F.isnull(check.column) if check.rule == NOT_NULL else F.isnotnull(check.column)
    )


def _failure_count(check: Check, matches_check: Column) -> Column:
    return {
        NOT_NULL: sum_if(matches_check, "count"),
        UNIQUE: F.count_if(matches_check & (F.col("count") > 1)),
        ACCEPTED_VALUES: F.count_if(matches_check),
    }[check.rule]


def _check_result_struct(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.rule).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        failures.alias("failures"),
    )
