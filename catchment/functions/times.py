"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def before(timestamp: str, cutoff: str) -> str:
    """Check whether a timestamp precedes an ISO date or datetime (UTC unless it has an offset)."""
    parsed = datetime.fromisoformat(cutoff)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    return f"(unix_micros({timestamp}) < {since_epoch // timedelta(microseconds=1)}L)"
