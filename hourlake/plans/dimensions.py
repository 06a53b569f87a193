"""Dimension tables that map IDs to logins and names. The marts count by login and name, so a rename counts twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.history import build_validity_intervals
from hourlake.operators.skew import HotKeys
from hourlake.session import checkpoint
from hourlake.sources.keyed import KeyedTable
from hourlake.sources.tables import SnapshotTable
from hourlake.sources.warehouse import MARTS, STATE, Warehouse

ACTORS = "actors"

_ACTIVITY_SCHEMA = "first_seen timestamp, last_seen timestamp, events bigint"
_LOGIN_SCHEMA = f"actor_id bigint, actor_login string, {_ACTIVITY_SCHEMA}"
_ACTOR_SCHEMA = (
    f"actor_id bigint, current_login string, login_count bigint, {_ACTIVITY_SCHEMA}"
)


def actor_table(warehouse: Warehouse) -> KeyedTable:
    """Return the actor dimension: one row per account with its current login, also exposed as the ACTORS mart view."""
    return warehouse.keyed(MARTS, ACTORS, _ACTOR_SCHEMA, ["actor_id"])


def apply_to_actor_dimension(
    warehouse: Warehouse, batch: DataFrame, batch_id: str
) -> KeyedTable:
    """Upsert a batch of events into the actor dimension, at most once per `batch_id`.

    A state table holds one row per account and login. It keeps the login count exact and lets each
    login's last-seen time determine the current login, even when events arrive out of order. Both
    tables are bucketed by account, and only the accounts in the batch are re-aggregated and
    written. Each table records the batch ID on commit, so a rerun performs only the remaining work.
    """
    logins = _login_table(warehouse)
    actors = actor_table(warehouse)
    if actors.table.has_applied(batch_id):
        return actors
    batch_logins = checkpoint(_aggregate_logins(batch))
    logins_applied = logins.table.has_applied(batch_id)
    totals = logins.rows_for(batch_logins.select("actor_id"))
    if not logins_applied:
        totals = logins.upsert(
            totals.unionByName(batch_logins)
            .groupBy(*logins.keys)
            .agg(*_activity_aggregates()),
            batch_id,
        )
    actors.upsert(_aggregate_accounts(totals), batch_id)
    return actors


def rebuild_actor_dimension(warehouse: Warehouse, events: DataFrame) -> KeyedTable:
    """Rebuild the actor and login tables from all events after a delete or reload, preserving applied batch IDs."""
    actors = actor_table(warehouse)
    actors.replace(
        _aggregate_accounts(_login_table(warehouse).replace(_aggregate_logins(events)))
    )
    return actors


def _login_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed(
        STATE,
        "actor_logins",
        _LOGIN_SCHEMA,
        ["actor_id", "actor_login"],
        bucket_by=["actor_id"],
    )


def _aggregate_logins(events: DataFrame) -> DataFrame:
    logins = events.filter(F.col("actor_id").isNotNull()).groupBy(
        "actor_id", "actor_login"
    )
    return logins.agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count("*").alias("events"),
    )


def _aggregate_accounts(logins: DataFrame) -> DataFrame:
    latest_login = F.max(
        F.when(F.col("actor_login").isNotNull(), F.struct("last_seen", "actor_login"))
    )
    return logins.groupBy("actor_id").agg(
        latest_login["actor_login"].alias("current_login"),
        F.count("actor_login").alias("login_count"),
        *_activity_aggregates(),
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
    ]


def repo_name_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of repository names. Reverting to an earlier name starts a new version.

    If several names share a timestamp, the lexicographically greatest is used.
    """
    repo_events = events.select("repo_id", "repo_name", "created_at").dropna()
    names = repo_events.groupBy("repo_id", "created_at").agg(
        F.max("repo_name").alias("repo_name")
    )
    history = build_validity_intervals(
        names,
        "repo_id",
        "created_at",
        "repo_name",
        HotKeys.find(repo_events, ["repo_id"]),
    )
    return history.withColumn("is_current", F.col("valid_to").isNull())


def build_repo_name_history(warehouse: Warehouse, events: DataFrame) -> SnapshotTable:
    table = warehouse.mart("repo_name_history")
    table.replace(repo_name_history(events))
    return table
