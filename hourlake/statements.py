"""Reference implementations of the queries in plain DuckDB SQL, independent of the Spark code.

Each statement is a file in the `sql` directory next to its query, and the tests compare their
results. A statement may reference another by name, as in `FROM stage_events`.
"""

import re
from pathlib import Path


def read_statements(*extra_roots: Path) -> dict[str, str]:
    """Return all statements by name, with dependencies inlined as CTEs so each needs only a data directory's tables."""
    paths = [
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    ]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip() for path in paths
    }

    def inline_dependencies(name: str) -> str:
        dependencies = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name]))
            & sql_by_name.keys()
        )
        if not dependencies:
            return sql_by_name[name]
        ctes = ",\n".join(
            f"{dependency} AS (\n{inline_dependencies(dependency)}\n)"
            for dependency in dependencies
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]}\n)"

    return {name: inline_dependencies(name) for name in sql_by_name}
