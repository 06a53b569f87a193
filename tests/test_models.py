"""Tests that the models outperform their baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.models.bots import classify_bots
from hourlake.models.churn import predict_churn
from hourlake.models.forecast import forecast_next_week
from hourlake.models.recommendations import recommend_repos
from hourlake.models.segments import PROFILE_COLUMNS, actor_profiles, segment_actors
from hourlake.plans.staging import read_events
from hourlake.reports.network import (
    actor_repo_edges,
    community_weekly_trend,
    repo_communities,
)
from hourlake.reports.repos import star_events
from hourlake.sources.dataset import read_table
from tests.support import (
    parse_utc_timestamp,
    make_raw_row,
    collect_dicts,
    create_staged_df,
    collect_tuples,
)

CUTOFF = date(2026, 2, 15)


@pytest.fixture
def events(spark, sample_dir):
    return read_events(spark, sample_dir)


def filter_before_day(events_df, day):
    return events_df.filter(F.col("event_date") < day)


def approx_scores(df, column):
    return pytest.approx(dict(collect_tuples(df, "actor_login", column)), abs=2e-6)


def test_forecast_beats_previous_week_baseline_without_leakage(events):
    cutoff = date(2026, 2, 22)
    forecast = forecast_next_week(events, cutoff)
    history_only = forecast_next_week(filter_before_day(events, cutoff), cutoff)
    assert forecast.error < 0.8 * forecast.week_ago_error
    assert collect_tuples(forecast.rows, "hour_start", "forecast") == collect_tuples(
        history_only.rows, "hour_start", "forecast"
    )
    assert forecast.rows.filter("forecast >= 0").count() == 168


def test_forecast_is_robust_to_outages_and_spikes(spark):
    start = parse_utc_timestamp("2026-01-04T00:00:00")
    hours = [hour for hour in range(5 * 168) if hour // 24 not in (30, 31)] + [
        700
    ] * 400
    rows = [
        make_raw_row(at=start + timedelta(hours=hour))
        for hour in hours
        for _ in range(2)
    ]
    forecast = forecast_next_week(create_staged_df(spark, rows), date(2026, 2, 8))
    assert all(
        row["forecast"] == pytest.approx(2, abs=0.3)
        for row in collect_dicts(forecast.rows)
    )


def test_detects_bots_without_using_held_out_labels_or_login_text(
    spark, events, sample_dir
):
    labels_df = read_table(spark, sample_dir, "actor_labels")
    scored = classify_bots(events, labels_df)
    assert scored.auc > 0.85
    assert (
        scored.rows.count() == events.select("actor_login").dropna().distinct().count()
    )

    reversed_login = {"actor_login": F.reverse("actor_login")}
    flipped_labels_df = labels_df.withColumns(
        {"is_bot": F.col("is_bot") != F.col("held_out"), **reversed_login}
    )
    rescored_df = classify_bots(
        events.withColumns(reversed_login), flipped_labels_df
    ).rows.withColumns(reversed_login)
    assert dict(
        collect_tuples(rescored_df, "actor_login", "bot_score")
    ) == approx_scores(scored.rows, "bot_score")


def test_scores_every_login_when_training_data_has_one_class(spark, awkward_dir):
    labels_df = read_table(spark, awkward_dir, "actor_labels").filter("is_bot")
    scored = classify_bots(read_events(spark, awkward_dir), labels_df)
    assert scored.auc is None
    assert (
        scored.rows.filter("bot_score BETWEEN 0 AND 1").count()
        == scored.rows.count()
        > 0
    )


def test_churn_prediction_uses_only_events_before_cutoff(events):
    scored = predict_churn(events, CUTOFF)
    history_only = predict_churn(filter_before_day(events, CUTOFF), CUTOFF)
    assert scored.auc > 0.75
    assert dict(
        collect_tuples(history_only.rows, "actor_login", "churn_score")
    ) == approx_scores(scored.rows, "churn_score")


def test_churn_label_requires_inactivity_over_exact_horizon(spark):
    last_seen = "2026-02-14T23:59:59.999999"
    return_times = {
        "at once": "2026-02-15T00:00:00",
        "just": "2026-02-28T23:59:59",
        "too late": "2026-03-01T00:00:00",
    }
    rows = [
        make_raw_row(login=login, at=ts)
        for login, return_ts in return_times.items()
        for ts in (last_seen, return_ts)
    ]
    churn_df = predict_churn(
        create_staged_df(
            spark, [*rows, make_raw_row(login="new", at="2026-02-20T00:00:00")]
        ),
        CUTOFF,
    ).rows
    assert collect_tuples(churn_df, "actor_login", "events_before", "churned") == [
        ("at once", 1, False),
        ("just", 1, False),
        ("too late", 1, True),
    ]
    assert {row["last_seen"] for row in collect_dicts(churn_df)} == {
        parse_utc_timestamp(last_seen)
    }


def test_segments_are_compact_and_deterministic(events):
    segmentation = segment_actors(events)
    rows = collect_dicts(
        segmentation.rows.join(actor_profiles(events, 5).drop("events"), "actor_login")
    )
    profiles = np.array([[row[column] for column in PROFILE_COLUMNS] for row in rows])
    segments = np.array([row["segment"] for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles - centroids[segments], axis=1)

    assert [row["distance"] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert dict(collect_tuples(segmentation.summary, "segment", "actors")) == Counter(
        segments.tolist()
    )
    rerun_df = segment_actors(events.repartition(7)).rows
    assert collect_tuples(rerun_df, "actor_login", "segment") == collect_tuples(
        segmentation.rows, "actor_login", "segment"
    )


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    rows = (
        [make_raw_row(login="a")] * 5
        + [make_raw_row(login="b")] * 7
        + [make_raw_row(login="c", type="ForkEvent")] * 5
    )
    segments_df = segment_actors(
        create_staged_df(spark, [*rows, make_raw_row(login="too quiet")])
    ).rows
    assert collect_tuples(segments_df, "actor_login", "segment", "distance") == [
        ("a", 1, 0.0),
        ("b", 1, 0.0),
        ("c", 0, 0.0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommends_full_top_k_of_unstarred_repos(spark, request, folder):
    events_df = read_events(spark, request.getfixturevalue(folder))
    train_stars = defaultdict(set)
    held_out_stars = set()
    for login, repo, day in collect_tuples(
        star_events(events_df), "actor_login", "repo_name", "event_date"
    ):
        if day < CUTOFF:
            train_stars[login].add(repo)
        else:
            held_out_stars.add((login, repo))
    popularity = Counter(repo for repos in train_stars.values() for repo in repos)
    repos_by_popularity = sorted(popularity, key=lambda repo: (-popularity[repo], repo))

    result = recommend_repos(events_df, CUTOFF)
    recs_by_login = defaultdict(list)
    for row in collect_dicts(result.rows.orderBy("place")):
        recs_by_login[row["actor_login"]].append(row)
        assert row["hit"] == ((row["actor_login"], row["repo_name"]) in held_out_stars)
    popularity_hits = 0
    for login, starred in train_stars.items():
        candidates = [repo for repo in repos_by_popularity if repo not in starred]
        popularity_hits += sum(
            (login, repo) in held_out_stars for repo in candidates[:10]
        )
        recs = recs_by_login[login]
        assert [row["place"] for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row["repo_name"] for row in recs} & set(candidates)) == len(recs)
        assert [row["score"] for row in recs] == sorted(
            (row["score"] for row in recs), reverse=True
        )
    assert result.popularity_hits == popularity_hits
    if folder == "sample_dir":
        assert result.hits > 1.5 * popularity_hits


def test_recommends_remaining_repos_when_nearly_all_are_starred(spark, either_path):
    stars = [("all", n) for n in range(40)] + [("most", n) for n in range(37)]
    rows = [
        make_raw_row(
            type="WatchEvent", login=login, repo=f"r{n}", at="2026-01-01T00:00:00"
        )
        for login, n in stars
    ]
    recs_df = recommend_repos(create_staged_df(spark, rows), CUTOFF).rows
    assert collect_tuples(recs_df, "actor_login", "repo_name") == [
        ("most", "r37"),
        ("most", "r38"),
        ("most", "r39"),
    ]


def test_communities_partition_repos_and_predict_held_out_activity(events):
    history_df = filter_before_day(events, CUTOFF)
    rows = collect_dicts(repo_communities(history_df))
    community_by_repo = {row["repo_name"]: row["community"] for row in rows}
    sizes = Counter(community_by_repo.values())
    assert (
        len(rows)
        == len(community_by_repo)
        == history_df.select("repo_name").dropna().distinct().count()
    )
    assert all(community_by_repo[name] == name for name in sizes)
    assert all(row["community_repos"] == sizes[row["community"]] for row in rows)
    assert max(sizes.values()) < len(rows) / 3

    train_edges = set(collect_tuples(actor_repo_edges(history_df)))
    communities_by_login = defaultdict(Counter)
    for login, repo in sorted(train_edges):
        communities_by_login[login][community_by_repo[repo]] += 1
    held_out_pairs = [
        (communities_by_login[login].most_common(1)[0][0], community_by_repo[repo])
        for login, repo in set(collect_tuples(actor_repo_edges(events))) - train_edges
        if login in communities_by_login and repo in community_by_repo
    ]
    actual_counts = Counter(actual for _, actual in held_out_pairs)
    random_baseline_hits = sum(
        actual_counts[predicted] for predicted, _ in held_out_pairs
    ) / len(held_out_pairs)
    assert (
        sum(predicted == actual for predicted, actual in held_out_pairs)
        > 2 * random_baseline_hits
    )


def test_weekly_trend_for_disconnected_communities(spark):
    def make_push(login, repo, day):
        return make_raw_row(login=login, repo=repo, at=f"2026-03-{day:02}T00:00:00")

    rows = [
        make_push(login, repo, 2) for login in ("a", "b") for repo in ("x/1", "x/2")
    ]
    rows += [
        make_push("a", "x/2", 9),
        make_push("c", "y/1", 9),
        make_push("c", "y/1", 23),
        make_push("ci[bot]", "z/1", 2),
    ]
    assert collect_tuples(community_weekly_trend(create_staged_df(spark, rows))) == [
        ("x/1", date(2026, 3, 16), 0, 0, 1),
        ("x/1", date(2026, 3, 2), 4, 2, 0),
        ("x/1", date(2026, 3, 23), 0, 0, 0),
        ("x/1", date(2026, 3, 9), 1, 1, 4),
        ("y/1", date(2026, 3, 16), 0, 0, 1),
        ("y/1", date(2026, 3, 23), 1, 1, 0),
        ("y/1", date(2026, 3, 9), 1, 1, 0),
        ("z/1", date(2026, 3, 16), 0, 0, 0),
        ("z/1", date(2026, 3, 2), 1, 1, 0),
        ("z/1", date(2026, 3, 23), 0, 0, 0),
        ("z/1", date(2026, 3, 9), 0, 0, 1),
    ]
