"""Small synthetic tables with ties, nulls, duplicates and malformed text. They contain no real activity.

Values are deliberately drawn from small ranges to exercise tie-breaking and boundary conditions frequently.
"""

import json
import random
from datetime import date, timedelta

from tests.support import parse_utc_timestamp

LOGINS = [
    "ada",
    "Ada",
    "ada ",
    "",
    "bo",
    "cy",
    "zoë",
    "～",
    "\U0001f600",
    "ci[bot]",
    "x[BOT]",
    "dee",
    "eli",
    None,
]
REPOS = [
    "a/app",
    "A/app",
    "ada",
    "",
    "b/lib",
    "c/é",
    "d/\U0001f680",
    "d/～",
    "e/web",
    "f/cli",
    "g/db",
    None,
]
TYPES = [
    *[
        "PushEvent",
        "WatchEvent",
        "PullRequestEvent",
        "ForkEvent",
        "IssuesEvent",
        "IssueCommentEvent",
    ]
    * 4,
    *[
        "PullRequestReviewEvent",
        "CreateEvent",
        "DeleteEvent",
        "pushevent",
        "PushEvent ",
        "",
        "NewEvent",
        None,
    ],
]
# The last week of 2025 falls in ISO week-year 2026, and daylight saving time starts on March 8.
DAYS = [
    date.fromisoformat(text)
    for text in "2025-12-29 2025-12-31 2026-01-01 2026-01-02 2026-01-31 2026-02-01 2026-02-02 2026-02-07 "
    "2026-02-08 2026-02-24 2026-02-28 2026-03-01 2026-03-02 2026-03-03 2026-03-08 2026-03-09".split()
]
TIMES = [
    "00:00:00",
    "00:30:00",
    "01:00:00.000001",
    "01:14:59",
    "06:00:00",
    "23:30:00",
    "23:59:59.999999",
]

MALFORMED_LINES = [
    '{"id":"1"',
    '{"id":"1"} trailing',
    '{"id":"1"}{"id":"2"}',
    '{"id":"1",}',
    "{'id':'1'}",
    '{"payload":NaN}',
    '[{"id":"1"}]',
    "17",
    "null",
    '{"actor":"someone"}',
    '{"actor":{"id":"7"}}',
    '{"org":[]}',
    '{"repo":{"id":1.0}}',
    '{"repo":{"id":9223372036854775808}}',
    '{"public":"true","extra":1}',
    '{"created_at":"2026-02-30T00:00:00Z"}',
    '{"created_at":"2026-03-01T00:00:00"}',
    '{"created_at":1772323200}',
]


def _random_payload(rng: random.Random):
    def maybe_corrupt(value):
        return (
            rng.choice([None, "1", 1.5, True, [], {}, 2**70])
            if rng.random() < 0.08
            else value
        )

    number = rng.randint(1, 2)
    commits = [
        maybe_corrupt(
            {
                "sha": maybe_corrupt(rng.choice("abcdef")),
                "author": maybe_corrupt({"name": maybe_corrupt(rng.choice(LOGINS))}),
            }
        )
        for _ in range(rng.randint(0, 3))
    ]
    labels = [
        maybe_corrupt({"name": maybe_corrupt(rng.choice(["bug", "Bug", "", "docs"]))})
        for _ in range(rng.randint(0, 2))
    ]
    base = {"repo": {"language": maybe_corrupt(rng.choice(["Go", "go", "", None]))}}
    fields = {
        "action": maybe_corrupt(
            rng.choice(["opened", "opened", "closed", "reopened", "Opened"])
        ),
        "number": maybe_corrupt(number),
        "size": maybe_corrupt(rng.randint(0, 30)),
        "commits": maybe_corrupt(commits),
        "issue": maybe_corrupt(
            {"number": maybe_corrupt(number), "labels": maybe_corrupt(labels)}
        ),
        "forkee": maybe_corrupt({"id": maybe_corrupt(rng.randint(1, 60))}),
        "pull_request": {
            "number": number,
            "merged": maybe_corrupt(rng.random() < 0.5),
            "base": base,
        },
        rng.choice(["a.b", "", "Action", "é"]): None,
    }
    return (
        rng.choice([None, [], 0, "text", '{"action":"opened"}', {}])
        if rng.random() < 0.08
        else fields
    )


def _random_event(rng: random.Random) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    repo_id = rng.choice([1, 1, 1, 2, 3, rng.randint(1, 60)])
    return {
        "id": maybe_null(rng.choice(["", "7", *[str(rng.randint(1, 900))] * 10])),
        "type": rng.choice(TYPES),
        "actor": maybe_null(
            {
                "id": maybe_null(rng.randint(1, 9)),
                "login": rng.choice([*LOGINS, f"u{rng.randint(1, 90)}"]),
            }
        ),
        "repo": maybe_null(
            {
                "id": maybe_null(repo_id),
                "name": rng.choice([*REPOS, *[f"r/{rng.randint(1, 70)}"] * 9]),
            }
        ),
        "org": rng.choice(
            [None, None, {}, {"login": "acme"}, {"id": 1, "login": "Acme"}]
        ),
        "payload": _random_payload(rng),
        "public": maybe_null(rng.random() < 0.9),
        "created_at": maybe_null(f"{rng.choice(DAYS)}T{rng.choice(TIMES)}Z"),
    }


def raw_events(rng: random.Random, count: int = 1500) -> list[dict]:
    rows = []
    for _ in range(count):
        event = _random_event(rng)
        created_at = event["created_at"] and parse_utc_timestamp(event["created_at"])
        source_date = (
            created_at.date() if created_at else rng.choice(DAYS)
        ) + timedelta(rng.choice([0] * 8 + [1, -1]))
        payload = (
            None
            if event["payload"] is None
            else json.dumps(event["payload"], ensure_ascii=rng.random() < 0.5)
        )
        row = event | {
            "created_at": created_at,
            "source_date": source_date,
            "payload": payload,
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def archive_lines(rng: random.Random) -> list[dict]:
    """Generate several days of lines, with one day at the malformed-line limit, one over it and one with only blanks."""
    malformed_counts_by_day = {1: 5, 2: 101, 3: 100, 5: 0}
    lines = [(date(2026, 3, 7), " \t")]
    for day, malformed_count in malformed_counts_by_day.items():
        texts = [
            MALFORMED_LINES[index % len(MALFORMED_LINES)]
            for index in range(malformed_count)
        ] + ["", "\t", "{}"]
        for _ in range(60):
            event = _random_event(rng) | rng.choice(
                [{}, {}, {"trace": {"deep": 1}}, {"ID": None}, {"id": 7}]
            )
            if event["actor"] and rng.random() < 0.2:
                event["actor"]["kind"] = "person"
            if event["created_at"] and rng.random() < 0.2:
                event["created_at"] = event["created_at"].replace(
                    "Z", rng.choice(["+05:30", "-08:00"])
                )
            texts.append(
                rng.choice(["", " "])
                + json.dumps(event, ensure_ascii=rng.random() < 0.5)
            )
        lines += [(date(2026, 3, day), text) for text in texts]
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "source_date": day,
            "source_hour": rng.choice([0, 3, 10, 23]),
            "line": text,
        }
        for line_id, (day, text) in enumerate(lines)
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    written_at = parse_utc_timestamp("2026-01-15T06:04:00")
    first_run_at = parse_utc_timestamp("2026-03-02T06:00:00")
    file_stems = [
        "2025-12-31-0",
        "2025-12-31-03",
        "2025-12-31-24",
        "2026-03-01-0",
        "2026-03-01-3",
        "2026-03-01-10",
    ]
    file_stems += ["2026-03-02-0", "2026-03-02-3", "2026-03-03-23", "2026-03-05-10"]
    paths = [
        "2025/12/31/00",
        "2025/12/31/03",
        "2025/12/31/24",
        "2026/03/01/3",
        "2026/03/01/10",
        "2026/02/30/00",
    ]
    return {
        "raw_events": raw_events(rng),
        "archive_lines": archive_lines(rng),
        "source_files": [
            {
                "file_name": f"{stem}.json.gz",
                "size_bytes": 5,
                "published_at": first_run_at + timedelta(days=index % 2 * 2),
            }
            for index, stem in enumerate(file_stems)
        ],
        "lake_files": [
            {
                "lake_path": path,
                "size_bytes": index % 2 * 5,
                "created_at": written_at + timedelta(microseconds=index - 2),
            }
            for index, path in enumerate(
                [
                    *(f"raw/{path}.json.gz" for path in paths),
                    "RAW/2026/03/01/00.json.gz",
                ]
            )
        ],
        "run_requests": [
            {
                "run_id": index,
                "run_kind": "manual",
                "run_date": day,
                "requested_at": written_at,
            }
            for index, day in enumerate(
                [date(2026, 1, 1), date(2026, 1, 1), date(2026, 3, 1), date(2026, 3, 2)]
            )
        ],
        "actor_labels": [
            {"actor_login": login, "is_bot": index % 2 == 0, "held_out": index % 3 == 0}
            for index, login in enumerate([*LOGINS[:-1], "never-seen"])
        ],
    }
