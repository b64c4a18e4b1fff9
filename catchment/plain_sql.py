"""Brute-force DuckDB reference queries for the jobs' results with default settings.

The queries live in the ``sql`` folders next to the jobs and share no logic with them. Tests
compare the two implementations on small tables. The jobs never run these queries.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "sql" / "terms.sql"

_DISTANCE = (
    "floor(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)"
    " + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"
    " + 0.5)::BIGINT"
)
_SUM_COLUMNS = (
    "population",
    "households",
    "children",
    "daytime_workers",
    "grocery_spend",
)
_MEAN_WEIGHTS = {
    "avg_income": "households",
    "avg_age": "population",
    "car_share": "households",
}

# Macros available in query templates. Distances are between the tables aliased as a and b.
_MACROS = {
    "located": "(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)",
    "distance": _DISTANCE,
    "nearest_node": f"arg_min(b.node_id, ({_DISTANCE}::HUGEINT << 64) + b.node_id) AS node_id",
    "variables": ", ".join(
        [f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in _SUM_COLUMNS]
        + [
            f"sum({name} * {weight}) / nullif(sum({weight}) FILTER ({name} IS NOT NULL), 0) AS {name}"
            for name, weight in _MEAN_WEIGHTS.items()
        ]
    ),
}


def list_sql_jobs() -> dict[str, Path]:
    """Map the name of each job that has a reference query to its SQL file."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path != _SHARED_CTES_PATH
    }


def statement(job_name: str) -> str:
    """Return a job's rendered reference query, which reads views named after the input tables."""
    return render_query(list_sql_jobs()[job_name].read_text())


def render_query(query: str) -> str:
    """Prepend the shared CTEs to a query and expand its macros."""
    sql = f"{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{query})"
    return Template(re.sub(r"\$by_rank\((.*?)\)", _expand_by_rank, sql)).substitute(
        _MACROS
    )


def _expand_by_rank(call: re.Match) -> str:
    """Expand ``$by_rank(x, y)`` into the pivoted columns x_1, y_1 through x_6, y_6."""
    return ", ".join(
        f"max({name.removeprefix('comp_')}) FILTER (dest_rank = {rank}) AS {name}_{rank}"
        for rank in range(1, 7)
        for name in call[1].split(", ")
    )
