"""Denylist of accounts erased from a raw table, which later writes must not reintroduce."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.pruning import build_pruning_predicate
from hourlake.sources.tables import SnapshotTable

# Maps each denylist column to the raw table field it is joined on.
_FIELDS = {"actor_login": "actor.login", "actor_id": "actor.id"}


@dataclass(frozen=True)
class ErasedAccounts:
    """A denylist table with an `actor_login` or an `actor_id` per row. Raw rows matching either are blocked.

    The denylist is joined directly from its files, so Spark broadcasts it only while they are small, and otherwise
    splits a skewed account's rows across several tasks.
    """

    table: SnapshotTable

    def exists(self) -> bool:
        return self.table.exists()

    def add(self, logins: DataFrame, ids: DataFrame) -> None:
        logins = logins.select("actor_login").dropna()
        ids = ids.select("actor_id").dropna()
        self.table.replace(
            self.table.with_stored(
                logins.unionByName(ids, allowMissingColumns=True)
            ).distinct()
        )

    def allowed(self, df: DataFrame) -> DataFrame:
        """Filter out rows from erased accounts. Rows with a null `actor` are kept."""
        if not self.exists():
            return df
        return self._join(
            self._join(df, "actor_login", "left_anti"), "actor_id", "left_anti"
        )

    def count_barred(self, df: DataFrame, *keys: str) -> DataFrame:
        """Count rows from erased accounts as `rows`, grouped by `keys`. Groups with no matches are omitted."""
        by_login, by_id = (
            build_pruning_predicate(field, self.table.read().select(name))
            for name, field in _FIELDS.items()
        )
        actor = F.struct(
            F.col("actor.login").alias("login"), F.col("actor.id").alias("id")
        ).alias("actor")
        actor_counts = df.filter(by_login | by_id).groupBy(*keys, actor).count()
        joined = self._join(
            self._join(actor_counts, "actor_login", "left"), "actor_id", "left"
        )
        matched = joined.dropna("all", subset=list(_FIELDS))
        return matched.groupBy(*keys).agg(F.sum("count").alias("rows"))

    def _join(self, df: DataFrame, join_key: str, how: str) -> DataFrame:
        denylist = self.table.read().select(join_key).dropna()
        return df.join(denylist, F.col(_FIELDS[join_key]) == denylist[join_key], how)
