"""Time series reports on event activity.

Every window here runs over data aggregated by day, hour, or week and type, so its size depends on
the date range rather than the number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.shares import percent, sum_if
from hourlake.functions.time import (
    MICROS_PER_HOUR,
    month_start,
    time_bucket_start,
    week_start,
)
from hourlake.operators.calendar import fill_missing_dates, fill_missing_steps
from hourlake.operators.ranking import most_frequent
from hourlake.plans.members import member_counts, total_events
from hourlake.plans.profiling import events_per_hour
from hourlake.schema import BOT_SUFFIX

HOURS_PER_WEEK = 168
ROLLUP_KEY = ("grain", "period_start", "event_type")

_GROUPING_SETS = [
    (grain, per_type)
    for per_type in (False, True)
    for grain in ("week", "month", "all")
]


def calendar_trend(events: DataFrame) -> DataFrame:
    """Return the zero-filled daily trend. Unlike the daily mart, the moving average includes empty days."""
    daily_counts = fill_missing_dates(
        events.groupBy("event_date").agg(F.count("*").alias("total_events")),
        "event_date",
    )
    date_window = Window.orderBy("event_date")
    week_ago_events = F.lag("total_events", 7).over(date_window)
    return daily_counts.withColumns(
        {
            "avg_7d": F.avg("total_events").over(
                date_window.rowsBetween(-6, Window.currentRow)
            ),
            "running_total": F.sum("total_events").over(date_window),
            "week_ago_events": week_ago_events,
            "week_ratio": F.try_divide("total_events", week_ago_events),
        }
    )


def with_periods(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"week": week_start("event_date"), "month": month_start("event_date")}
    )


def expand_grouping_sets(df: DataFrame, *value_cols: str) -> DataFrame:
    """Explode each row into one row for each of the six grouping sets, keeping `value_cols`.

    `df` must have `week`, `month` and `event_type` columns. In the output, a null `event_type` means
    all types, and `cell` is the index into `_GROUPING_SETS`.
    """
    period_starts = {
        "week": F.col("week"),
        "month": F.col("month"),
        "all": F.lit(None).cast("date"),
    }
    rollup_keys = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_starts[grain].alias("period_start"),
            F.when(F.lit(per_type), F.col("event_type")).alias("event_type"),
        )
        for grain, per_type in _GROUPING_SETS
    )
    return df.select(
        F.posexplode(F.array(*rollup_keys)).alias("cell", "key"), *value_cols
    ).select("cell", "key.*", *value_cols)


def _is_first_appearance(grain: str, per_type: bool) -> Column:
    partition_cols = (
        ["is_actor", "member", "event_type"] if per_type else ["is_actor", "member"]
    )
    period = F.lit(grain) if grain == "all" else F.col(grain)
    previous_period = F.lag(period).over(
        Window.partitionBy(*partition_cols).orderBy("week", "month")
    )
    return F.col("member").isNotNull() & ~previous_period.eqNullSafe(period)


def activity_rollup(events: DataFrame) -> DataFrame:
    """Compute weekly, monthly and all-time event totals and exact distinct counts, per type and overall.

    Flagging the first occurrence of each actor or repository in each group turns distinct counts into
    sums, so only pre-aggregated totals need to be expanded across the grouping sets.
    """
    group_keys = ["week", "month", "event_type"]
    first_seen_flags = {
        f"first_in_{index}": _is_first_appearance(*grouping_set)
        for index, grouping_set in enumerate(_GROUPING_SETS)
    }
    totals = (
        member_counts(with_periods(events), group_keys)
        .repartition("is_actor", "member")
        .withColumns(first_seen_flags)
        .groupBy(*group_keys, "is_actor")
        .agg(
            F.sum("events").alias("events"),
            F.array(*map(F.count_if, first_seen_flags)).alias("newcomers"),
        )
    )
    first_seen_count = F.col("newcomers")[F.col("cell")]
    return (
        expand_grouping_sets(totals, "is_actor", "events", "newcomers")
        .groupBy(*ROLLUP_KEY)
        .agg(
            total_events().alias("total_events"),
            sum_if(F.col("is_actor"), first_seen_count).alias("unique_actors"),
            sum_if(~F.col("is_actor"), first_seen_count).alias("unique_repos"),
        )
    )


def weekly_type_shift(events: DataFrame) -> DataFrame:
    """Return each event type's weekly share and rank, with its share in the previous calendar week."""
    week = week_start("event_date").alias("week_start")
    counts = events.groupBy(week, "event_type").agg(F.count("*").alias("events"))
    week_window = Window.partitionBy("week_start")
    shares = counts.withColumns(
        {
            "pct": percent(F.col("events"), F.sum("events").over(week_window)),
            "type_rank": F.rank()
            .over(week_window.orderBy(F.desc("events")))
            .cast("long"),
        }
    )
    previous_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7, -7
    )
    zero_if_any_events = F.max(F.lit(0.0)).over(previous_week_window)
    return shares.withColumn(
        "previous_pct",
        F.coalesce(
            F.max("pct").over(previous_week_window.partitionBy("event_type")),
            zero_if_any_events,
        ),
    )


def hourly_anomalies(events: DataFrame, factor: float = 3) -> DataFrame:
    """Flag hourly spikes and dips relative to the median for the same hour of the week.

    The median keeps the baseline robust to outliers such as traffic bursts and outages.
    """
    hourly_counts = fill_missing_steps(events_per_hour(events), "hour")
    hour_of_week_window = Window.partitionBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)))
    count = F.col("events")
    expected = F.col("expected")
    anomaly_label = (
        F.when(count > factor * expected, "spike")
        .when(factor * count < expected, "dip")
        .otherwise("normal")
    )
    return hourly_counts.withColumn(
        "expected", F.median("events").over(hour_of_week_window)
    ).select(
        time_bucket_start(F.col("hour"), MICROS_PER_HOUR).alias("hour_start"),
        "events",
        "expected",
        anomaly_label.alias("verdict"),
    )


def is_declared_bot() -> Column:
    return F.col("actor_login").endswith(BOT_SUFFIX)


def bot_share_daily(events: DataFrame) -> DataFrame:
    """Return daily event counts for declared bots, other accounts and null logins, plus the top login."""
    login = F.col("actor_login")
    count = F.col("count")
    login_counts = events.groupBy("event_date", "actor_login").count()
    return login_counts.groupBy("event_date").agg(
        sum_if(is_declared_bot(), count).alias("bot_events"),
        sum_if(~is_declared_bot(), count).alias("other_events"),
        sum_if(login.isNull(), count).alias("anonymous_events"),
        percent(sum_if(is_declared_bot(), count), F.sum(count)).alias("bot_pct"),
        most_frequent(login, count).alias("top_login"),
        F.max(F.when(login.isNotNull(), count)).alias("top_login_events"),
    )
