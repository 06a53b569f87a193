"""Table and column descriptions for the published relations, shown as comments in the catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from hourlake.schema import TYPE_COUNTERS


@dataclass(frozen=True)
class TableDescription:
    summary: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)


_EVENT_DATE = "The UTC date on which the event happened."
_EVENT_HOUR = "The UTC hour in which the event happened, from 0 to 23."
_EVENT_WEEKDAY = (
    "The UTC weekday on which the event happened, from 1 for Sunday to 7 for Saturday."
)
_EVENT_TYPE = "The kind of event as the source spelled it, such as PushEvent. A WatchEvent is a star."
_PUBLIC = "Whether the event is public."
_SOURCE_DATE = (
    "The day of the hourly file, which for a late row is after the event's own."
)

RAW_TABLE = TableDescription(
    "One row for every well-formed line that was loaded, repeats and incomplete rows included.",
    {
        "id": "The event's id at the source. It may be null, empty or repeated, and its text order is not time order.",
        "type": _EVENT_TYPE,
        "actor": "The account that acted.",
        "repo": "The repository that was acted on.",
        "org": "The organization that owns the repository, if any does.",
        "payload": "The event's details as JSON text, whose shape depends on the type.",
        "public": _PUBLIC,
        "created_at": "The instant at which the event happened; null if the line had none.",
        "event_date": _EVENT_DATE,
        "source_date": _SOURCE_DATE,
    },
)

LOADED_FILES = TableDescription(
    "One row for every lake file that a load has stored or set aside.",
    {
        "lake_path": "The file's path below the lake's root.",
        "source_date": "The day that the file belongs to.",
        "size_bytes": "The file's size when a load last inspected it.",
        "landed_at": "When the inspected copy was written to the lake.",
        "intact": "Whether that copy was whole gzip with correct checksums.",
        "status": "stored if its lines are in the raw table, set_aside if not, unsettled if a stopped load left doubt.",
        "load_id": "The load that gave the file its status.",
    },
)

LOAD_HISTORY = TableDescription(
    "One row for every day that a batch load or a stream's batch worked on.",
    {
        "load_id": "The id that the days of one load share.",
        "kind": "batch if the load replaces days, stream if it adds files, adoption if it finds stored ones.",
        "started_at": "When the load began.",
        "source_date": "The day whose files were read.",
        "outcome": "loaded, no_files, over_budget, unreadable, interrupted or mismatched.",
        "files": "The number of the day's files that the load took up.",
        "damaged_files": "How many of those were not intact.",
        "bad_lines": "The number of malformed lines.",
        "rows_written": "The rows that reached the raw table's files, as counted by the write itself.",
        "rows_blocked": "The well-formed lines that were left out because their account is erased.",
        "blocked_by_date": "The same for each event date.",
    },
)

# Descriptions of the staging view and the marts, keyed by name.
PUBLISHED_TABLES = {
    "stage_events": TableDescription(
        "The raw rows that have an id, a type and a time, flattened. A redelivered event has a row for each copy.",
        {
            "event_id": "The event's id at the source. Adjacent hourly files may deliver it twice.",
            "event_type": _EVENT_TYPE,
            "actor_id": "The id of the account that acted, which outlasts a rename.",
            "actor_login": "The account's login at the time.",
            "repo_id": "The id of the repository, which outlasts a rename.",
            "repo_name": "The repository's name at the time, as owner/name.",
            "org_login": "The login of the owning organization; null for a personal repository.",
            "created_at": "The instant at which the event happened.",
            "event_date": _EVENT_DATE,
            "event_hour": _EVENT_HOUR,
            "event_day_of_week": _EVENT_WEEKDAY,
            "public": _PUBLIC,
        },
    ),
    "daily_activity": TableDescription(
        "One row for every UTC date that has events, behind the dashboard's trend chart.",
        {
            "event_date": "The UTC date that the row counts.",
            "total_events": "The date's events of every type, repeats included.",
            "unique_actors": "The exact number of distinct logins that were active on the date.",
            "unique_repos": "The exact number of distinct repository names that had events on the date.",
            **{
                name: f"The date's events of type {event_type}."
                for name, event_type in TYPE_COUNTERS.items()
            },
            "total_events_7d_avg": "The mean of total_events over this row and the six before, whatever their dates.",
        },
    ),
    "event_type_summary": TableDescription(
        "One row for every event type over all history, behind the dashboard's pie chart.",
        {
            "event_type": _EVENT_TYPE,
            "event_count": "The events of this type, repeats included.",
            "unique_actors": "The exact number of distinct logins with an event of this type.",
            "unique_repos": "The exact number of distinct repository names with an event of this type.",
            "first_seen_date": "The UTC date of the type's earliest event.",
            "last_seen_date": "The UTC date of the type's latest event.",
            "pct_of_total": "The type's percentage of all events, to two decimals. The rows need not add up to 100.",
        },
    ),
    "hourly_activity": TableDescription(
        "One row for every hour of the week that has events, over all history, behind the dashboard's heatmap.",
        {
            "event_hour": _EVENT_HOUR,
            "event_day_of_week": _EVENT_WEEKDAY,
            "total_events": "The events in this hour of the week, repeats included.",
            "unique_actors": "The exact number of distinct logins that were ever active in this hour of the week.",
        },
    ),
}
