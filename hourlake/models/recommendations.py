"""Recommend repositories from stars, using item-based nearest neighbours with a popularity prior."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.neighbours import nearest_sets
from hourlake.operators.ranking import rank_all, top_per_group
from hourlake.operators.skew import lookup_join
from hourlake.reports.repos import memberships, star_events
from hourlake.session import checkpoint, get_shuffle_partitions

_STAR_KEY = ["actor_login", "repo_name"]
_MAX_NEIGHBOURS = 30
_PRIOR_WEIGHT = 3
_SMOOTHING = 3
_FIXED_POINT_SCALE = 1_000_000
_RECOMMENDATIONS_PER_TASK = 10_000


@dataclass(frozen=True)
class Recommendations:
    """Recommendation rows, with holdout hit counts for the model and the popularity baseline."""

    rows: DataFrame
    hits: int
    popularity_hits: int


def most_popular_unstarred(stars: DataFrame, top_k: int) -> DataFrame:
    """For each login, return the `top_k` repositories by `stargazers` that it has not starred.

    A login with n stars only needs the global top n + `top_k` as candidates, so the cost scales with
    the number of stars and avoids a cross join with the full catalogue.
    """
    popularity_order = [F.desc("stargazers"), "repo_name"]
    ranked_repos = rank_all(
        stars.groupBy("repo_name").agg(F.count("*").alias("stargazers")),
        popularity_order,
    )
    search_depths = stars.groupBy("actor_login").agg(
        (F.count("*") + top_k).alias("depth")
    )
    blocks = search_depths.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), "depth", F.lit(_RECOMMENDATIONS_PER_TASK))),
    )
    blocks = checkpoint(
        blocks.repartition(
            get_shuffle_partitions(stars.sparkSession), "actor_login", "first"
        )
    )
    block_end = F.least("depth", F.col("first") + (_RECOMMENDATIONS_PER_TASK - 1))
    candidate_ranks = blocks.select(
        "actor_login", F.explode(F.sequence("first", block_end)).alias("place")
    )
    unstarred = (
        lookup_join(candidate_ranks, ranked_repos, ["place"])
        .drop("place")
        .join(stars, _STAR_KEY, "left_anti")
    )
    return top_per_group(unstarred, ["actor_login"], popularity_order, top_k).drop(
        "place"
    )


def neighbour_cooccurrence(stars: DataFrame) -> DataFrame:
    """Return one row per star and neighbouring repository, with the smoothed co-occurrence rate as `evidence`."""
    likelihood = (
        F.col("shared") * _FIXED_POINT_SCALE / (F.col("size") + _SMOOTHING)
    ).cast("long")
    neighbour = F.struct(
        F.col("partner").alias("repo_name"),
        F.col("partner_size").alias("stargazers"),
        likelihood.alias("evidence"),
    )
    neighbours = (
        nearest_sets(memberships(stars), _MAX_NEIGHBOURS, min_shared=2)
        .groupBy(F.col("item").alias("repo_name"))
        .agg(F.collect_list(neighbour).alias("neighbours"))
    )
    return lookup_join(stars, checkpoint(neighbours), ["repo_name"]).select(
        "actor_login", F.inline("neighbours")
    )


def recommend_repos(
    events: DataFrame, cutoff: date, top_k: int = 10
) -> Recommendations:
    """Recommend repositories per login from stars before `cutoff`, flagging those it starred later as `hit`.

    Repositories without co-occurrence evidence are scored on popularity alone, so adding the most popular
    unstarred ones as candidates makes the top k exact. Every login gets a full list if enough repositories exist.
    """
    is_history = F.col("event_date") < cutoff
    stars = checkpoint(
        star_events(events).filter(is_history).select(*_STAR_KEY).distinct()
    )
    holdout = checkpoint(
        star_events(events)
        .filter(~is_history)
        .select(*_STAR_KEY, F.lit(True).alias("hit"))
        .distinct()
    )
    popular = checkpoint(most_popular_unstarred(stars, top_k))

    candidates = (
        neighbour_cooccurrence(stars)
        .unionByName(popular.withColumn("evidence", F.lit(0)))
        .groupBy(*_STAR_KEY)
        .agg(
            F.sum("evidence").alias("evidence"), F.max("stargazers").alias("stargazers")
        )
        .join(stars, _STAR_KEY, "left_anti")
    )
    score = F.col("evidence") / _FIXED_POINT_SCALE + _PRIOR_WEIGHT * F.col(
        "stargazers"
    ) / max(stars.count(), 1)
    top_candidates = top_per_group(
        candidates.withColumn("score", score),
        ["actor_login"],
        [F.desc("score"), "repo_name"],
        top_k,
    )
    recommendations = checkpoint(
        top_candidates.join(holdout, _STAR_KEY, "left")
        .fillna(False, "hit")
        .select("actor_login", "place", "repo_name", "score", "hit")
    )
    return Recommendations(
        recommendations,
        recommendations.filter("hit").count(),
        popular.join(holdout, _STAR_KEY, "left_semi").count(),
    )
