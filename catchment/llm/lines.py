"""Boilerplate removal: drop lines that appear on a large fraction of a host's pages.

Uses only built-in functions, and shuffles lines as 64-bit hashes. If the boilerplate is small
enough to broadcast, texts are not shuffled. Otherwise they are joined to the positions of the
lines to drop. Both strategies give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, lower, try_parse_url, xxhash64

from catchment.llm.rows import pack_row, unpack_row, remove_ranges
from catchment.operators.joins import lookup_join
from catchment.session import BROADCAST_ROWS, broadcast_if_small
from catchment.sources.workspace import checkpoint_observing

_LINES = r"split(text, '\n')"
_LINE_HASH = r"xxhash64(btrim(line, ' \t\r'))"
_LINE_HASHES = f"transform({_LINES}, line -> {_LINE_HASH})"
# Scanning a longer list for every line of a host would cost more than shuffling its texts.
_MAX_LINES_PER_LIST = 1_024


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Drop from ``text`` every line found on more than ``ratio`` of its host's pages.

    Lines on fewer than ``min_pages`` pages are always kept, so that small sites do not lose all
    their content. Lines are trimmed before comparison and counted once per page. Blank lines are
    kept. Adds ``n_lines`` and ``n_dropped_lines``, replacing existing columns with those names.

    Each row is one page. All rows are returned, including duplicates, rows with a null id and
    rows that lose every line. Pages with a null host are grouped as one site. A null text stays
    null and has zero lines, and empty input gives empty output. Each text is split in full,
    regardless of length, using a few times its size in memory.
    """
    pages = pack_row(docs, "doc_id", "text", xxhash64(host).alias("host"))
    boilerplate, metrics = checkpoint_observing(
        _find_boilerplate(pages, ratio, min_pages)
    )
    if _fits_in_lists(boilerplate, metrics["rows"]):
        pages = _filter_lines_by_list(pages, boilerplate)
    else:
        pages = _filter_lines_by_join(
            pages, broadcast_if_small(boilerplate, metrics["rows"])
        )
    return unpack_row(
        pages,
        text=r"if(array_size(kept) = array_size(lines), text, array_join(kept, '\n'))",
        n_lines="coalesce(array_size(lines), 0)",
        n_dropped_lines="coalesce(array_size(lines) - array_size(kept), 0)",
    )


def _fits_in_lists(boilerplate: DataFrame, rows: int) -> bool:
    if rows > BROADCAST_ROWS.of(boilerplate.sparkSession):
        return False
    oversized_hosts = (
        boilerplate.groupBy("host").count().where(f"count > {_MAX_LINES_PER_LIST}")
    )
    return rows <= _MAX_LINES_PER_LIST or oversized_hosts.isEmpty()


def _filter_lines_by_list(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Add the ``lines`` and ``kept`` columns, using a broadcast list of line hashes per host."""
    hashes_by_host = boilerplate.groupBy("host").agg(
        expr("collect_list(line) AS listed")
    )
    kept_expr = f"filter(lines, line -> NOT array_contains(listed, {_LINE_HASH}))"
    return (
        pages.join(broadcast(hashes_by_host), "host", "left")
        .selectExpr("*", f"{_LINES} AS lines")
        .selectExpr("*", f"if(listed IS NULL, lines, {kept_expr}) AS kept")
    )


def _filter_lines_by_join(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Filter like ``_filter_lines_by_list``, using joins to handle any amount of boilerplate."""
    pages = pages.selectExpr(
        "row", "text", "host", "struct(doc_id, host, xxhash64(text)) AS page"
    )
    dropped_positions = (
        pages.selectExpr("host", "page", f"posexplode({_LINE_HASHES}) AS (place, line)")
        .join(boilerplate, ["host", "line"], "semi")
        .groupBy("page")
        .agg(expr("sort_array(collect_set(place)) AS places"))
    )
    kept_expr = remove_ranges(
        "lines", "places", "transform(places, place -> place + 1)"
    )
    return (
        pages.join(dropped_positions, "page", "left")
        .selectExpr("*", f"{_LINES} AS lines")
        .selectExpr("*", f"if(places IS NULL, lines, {kept_expr}) AS kept")
    )


def _find_boilerplate(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Return boilerplate (``host``, ``line``) pairs. Both counts use map-side aggregation."""
    frequent_lines = (
        pages.selectExpr("host", f"explode(array_distinct({_LINE_HASHES})) AS line")
        .where("line != xxhash64('')")
        .groupBy("host", "line")
        .agg(expr("count(*) AS line_pages"))
        .where(f"line_pages >= {min_pages}")
    )
    host_counts = pages.groupBy("host").agg(expr("count(*) AS host_pages"))
    line_stats = lookup_join(frequent_lines, host_counts, ["host"], "inner")
    return line_stats.where(expr("line_pages / host_pages") > ratio).select(
        "host", "line"
    )
