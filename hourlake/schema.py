"""Event schemas and constants shared across jobs."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _nullable_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_INTEGER = LongType()

# Schema of a published event. All fields are nullable; `payload` holds arbitrary JSON text.
EVENT_SCHEMA = _nullable_struct(
    id=_TEXT,
    type=_TEXT,
    actor=_nullable_struct(
        id=_INTEGER,
        login=_TEXT,
        display_login=_TEXT,
        gravatar_id=_TEXT,
        url=_TEXT,
        avatar_url=_TEXT,
    ),
    repo=_nullable_struct(id=_INTEGER, name=_TEXT, url=_TEXT),
    org=_nullable_struct(
        id=_INTEGER, login=_TEXT, gravatar_id=_TEXT, url=_TEXT, avatar_url=_TEXT
    ),
    payload=_TEXT,
    public=BooleanType(),
    created_at=TimestampType(),
)

# Loaded events also record the date of their hourly source file.
RAW_SCHEMA = StructType([*EVENT_SCHEMA, StructField("source_date", DateType())])

# Rows missing any of these fields are not counted as events.
REQUIRED_FIELDS = ("id", "type", "created_at")

# Event types documented by GitHub.
ACCEPTED_TYPES = (
    "CommitCommentEvent",
    "CreateEvent",
    "DeleteEvent",
    "ForkEvent",
    "GollumEvent",
    "IssueCommentEvent",
    "IssuesEvent",
    "MemberEvent",
    "PublicEvent",
    "PullRequestEvent",
    "PullRequestReviewCommentEvent",
    "PullRequestReviewEvent",
    "PushEvent",
    "ReleaseEvent",
    "SponsorshipEvent",
    "WatchEvent",
)

# Maps each counter column in the daily mart to the event type it counts.
TYPE_COUNTERS = {
    "push_events": "PushEvent",
    "pr_events": "PullRequestEvent",
    "issue_events": "IssuesEvent",
    "watch_events": "WatchEvent",
    "fork_events": "ForkEvent",
    "create_events": "CreateEvent",
    "issue_comment_events": "IssueCommentEvent",
    "pr_review_events": "PullRequestReviewEvent",
}

# Login suffix of self-declared bot accounts.
BOT_SUFFIX = "[bot]"

# Columns that load, audit and compaction jobs add alongside the event fields.
_RESERVED_COLUMN_NAMES = frozenset(
    "event_date files found frame instant line line_id partition position source_date source_hour verdict".split()
)


def with_fields(schema: StructType, fields: Mapping[str, str]) -> StructType:
    """Return the schema with `fields` (dotted path to SQL type) appended to their parent structs.

    An existing field must already have the requested type, since changing it would make stored files unreadable.
    """
    for path, type_name in fields.items():
        parts = path.split(".")
        data_type = DataType.fromDDL(type_name)
        if (
            not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", path, re.ASCII)
            or parts[0].lower() in _RESERVED_COLUMN_NAMES
        ):
            raise ValueError(f"{path!r} cannot name a field")
        if not _is_json_type(data_type):
            raise ValueError(
                f"{path} must be a string, bigint, double or boolean, or an array or struct of those"
            )
        schema = _with_field(schema, parts, data_type)
    return schema


def _is_json_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return bool(data_type.fields) and all(
            _is_json_type(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_json_type(data_type.elementType)
    return data_type in (_TEXT, _INTEGER, DoubleType(), BooleanType())


def _with_field(
    struct: StructType, path_parts: Sequence[str], data_type: DataType
) -> StructType:
    name, *subpath = path_parts
    types = {field.name: field.dataType for field in struct}
    # JSON keys are case-sensitive, but Spark column names are not.
    if name not in types and name.lower() in map(str.lower, types):
        raise ValueError(f"{name} differs from a declared field only in case")
    current_type = types.get(name, StructType() if subpath else data_type)
    if not (
        isinstance(current_type, StructType) if subpath else current_type == data_type
    ):
        raise ValueError(f"{name} is already declared as {current_type.simpleString()}")
    return _nullable_struct(
        **types
        | {
            name: (
                _with_field(current_type, subpath, data_type) if subpath else data_type
            )
        }
    )
