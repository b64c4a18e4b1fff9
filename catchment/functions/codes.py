"""Format validation for industry codes and identifiers."""

from __future__ import annotations

# The number of digits in a full code of each industry classification.
CODE_DIGITS = {"NAICS": 8, "SIC": 6}


def is_all_digits(text: str) -> str:
    """Check that a string is one or more ASCII digits. A trailing newline is rejected."""
    return rf"({text} RLIKE r'\A[0-9]+\z')"


def code_status(code: str, num_digits: str) -> str:
    """Return the format error that keeps a stored code from matching lookups, or 'ok'."""
    return f"""CASE
        WHEN coalesce(trim({code}), '') = '' THEN 'missing'
        WHEN NOT {is_all_digits(f"trim({code})")} THEN 'not_numeric'
        WHEN length(trim({code})) != {num_digits} THEN 'wrong_length'
        WHEN length({code}) != {num_digits} THEN 'padded'
        ELSE 'ok' END"""


def id_error_reason(identifier: str) -> str:
    """Return 'missing' or 'non_numeric' for an invalid identifier, or null for a valid one."""
    return f"""CASE
        WHEN coalesce(string({identifier}), '') = '' THEN 'missing'
        WHEN NOT {is_all_digits(f"string({identifier})")} THEN 'non_numeric' END"""


def normalize_brand_name(name: str) -> str:
    """Trim a company name and uppercase its ASCII letters. Return null if the result is empty."""
    return (
        f"nullif(translate(trim({name}), 'abcdefghijklmnopqrstuvwxyz',"
        " 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
    )
