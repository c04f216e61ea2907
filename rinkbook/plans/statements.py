"""Load the ``.sql`` files next to the queries, each of which defines a result in DuckDB SQL.

A file selects from the input tables and from the results listed in its ``-- uses:`` header. A
``-- reading: TABLE from RESULT`` header substitutes that result for the input table, in both the query and
its dependencies.
"""

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Return the available SQL files, keyed by result name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def _parse_header_list(text: str, label: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.+)$", text, re.MULTILINE)
    return match[1].split(", ") if match else []


def _with_ctes(ctes: dict[str, str], statement: str) -> str:
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def build_standalone_sql(name: str) -> str:
    """Build a self-contained SQL statement for a result, with its dependencies inlined as CTEs."""
    text = sql_files()[name].read_text(encoding="utf-8").strip()
    overrides = dict(
        entry.split(" from ") for entry in _parse_header_list(text, "reading")
    )
    statement = _with_ctes(
        {dep: build_standalone_sql(dep) for dep in _parse_header_list(text, "uses")},
        text,
    )
    statement = _with_ctes(
        {table: f"SELECT * FROM {result}" for table, result in overrides.items()},
        statement,
    )
    return _with_ctes(
        {result: build_standalone_sql(result) for result in overrides.values()},
        statement,
    )
