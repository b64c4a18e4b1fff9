"""Small helpers for composing SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def compute_once(**columns: str) -> str:
    """Wrap expensive columns in a generator so that each is evaluated once per row.

    Predicate pushdown moves a filter below an ordinary projection, duplicating the column's
    expression for every reference. Filters on a generator's output are not pushed down.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return f"inline(array(named_struct({fields})))"


def nested_literal(value: object, data_type: str) -> str:
    """Encode nested numbers as a single literal, regardless of the number of elements."""
    return f"from_json('{json.dumps(value)}', '{data_type}')"


def cell_key(level: str, row: str, column: str) -> str:
    """Pack a grid cell into a bigint key. Row and column must be within +/- 2 ** 28."""
    return f"(shiftleft(bigint({level}), 58) + shiftleft(bigint({row}), 29) + {column})"
