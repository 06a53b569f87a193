"""Synthetic test documents, including edge cases, and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourlake.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\ufeffno\u00a0break \U0001f600 ÄÖÜ\x00end",
]
EDGE_CASE_TEXTS += ["x" * 30_000]

# Synthetic languages, each defined by a small set of syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "te", "ki", "ma"],
    "bb": ["sch", "ung", "ber", "keit", "ö", "ver", "st", "ein"],
    "cc": ["ак", "ни", "по", "ст", "ва", "ло", "ре", "ум"],
}


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return (
        "".join(
            token + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
            for token in tokens
        ).strip()
        + "."
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions from (doc_id, text) pairs."""
    records = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return create_local_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    common_names = (
        "id",
        "node",
        "count",
        "key",
        "version",
        "removed",
        "score",
        "label",
        "vector",
        "rank",
        "a.b",
    )
    return df.selectExpr(
        "*",
        *(f"'clash' AS `{name}`" for name in {*common_names, *names} - set(df.columns)),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(ids: Sequence[int], has_edge: Callable[[int, int], bool]) -> list[int]:
    """Return the minimum ID in each node's connected component. `has_edge` takes two indices into `ids`."""
    component_ids: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        frontier = [start] if start not in component_ids else []
        while frontier:
            component_ids.update(dict.fromkeys(frontier, ids[start]))
            frontier = [
                j
                for j in range(len(ids))
                if j not in component_ids and any(has_edge(i, j) for i in frontier)
            ]
    return [component_ids[i] for i in range(len(ids))]
