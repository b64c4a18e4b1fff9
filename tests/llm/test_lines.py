from __future__ import annotations

import random

import pytest

from catchment.llm.lines import drop_boilerplate, extract_host
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table

PAGE_SCHEMA = f"{DOC_SCHEMA}, source string"


def test_boilerplate_ratio_is_computed_per_site(tight, capsys):
    def make_page(site: str, doc_id: int, pages_with_menu: int) -> tuple:
        menu = ["  Menu\r", "", "Menu"] if doc_id < pages_with_menu else [""]
        text = "\n".join(["Header", f"own {doc_id}", *menu, "Footer"])
        return doc_id, text, f"https://{site.upper() if doc_id % 2 else site}/{doc_id}"

    sites = {"a.example": (10, 3), "b.example": (12, 3), "c.example": (2, 2)}
    rows = [
        make_page(site, n, menus)
        for site, (pages, menus) in sites.items()
        for n in range(pages)
    ]
    cleaned_df = drop_boilerplate(
        table(tight, PAGE_SCHEMA, rows), extract_host("source"), 0.25, min_pages=3
    )
    assert collect_sorted(
        cleaned_df.where("doc_id = 0").select("source", "text", "n_dropped_lines")
    ) == [
        ("https://a.example/0", "own 0\n", 4),
        ("https://b.example/0", "own 0\n  Menu\r\n\nMenu", 2),
        ("https://c.example/0", rows[-2][1], 0),
    ]
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )


@pytest.mark.parametrize(("session", "texts_move"), [("spark", False), ("tight", True)])
def test_drop_boilerplate_matches_brute_force_on_random_pages(
    request, capsys, session, texts_move
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    lines = [
        f"{pad}line {int(rng.paretovariate(0.5))}" for pad in ["", " ", "\t"] * 300
    ]
    lines += [""] * 99
    hosts = rng.choices(["hot", "a", "b", None], [6, 3, 1, 1], k=300)
    pages = [
        (host, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for host in hosts
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, [(n, text, host) for n, (host, text) in enumerate(pages)]
    )
    cleaned_df = drop_boilerplate(pages_df, ratio=0.1, min_pages=4).select(
        "doc_id", "text"
    )
    assert collect_sorted(cleaned_df) == [
        *enumerate(brute.remove_boilerplate(pages, 0.1, 4))
    ]
    cleaned_df.explain()
    assert ("hashpartitioning(page" in capsys.readouterr().out) == texts_move


@pytest.mark.parametrize("count", [1_000, 30_000])
def test_handles_edge_cases_and_empty_input(spark, count):
    many_lines = "\n".join(map(str, range(count)))
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, many_lines, None)] * 4 + [
        (None, f"mine\n{many_lines}", None),
        (3, "x", None),
    ]
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    )
    assert collect_sorted(
        cleaned_df.where("source = 'odd'").select("doc_id", "text")
    ) == [*enumerate(EDGE_CASE_TEXTS)]
    assert collect_sorted(
        cleaned_df.where("source IS NULL").select("text", "n_lines")
    ) == [
        *[("", count)] * 4,
        ("mine", count + 1),
        ("x", 1),
    ]
    assert_columns_preserved(cleaned_df, "n_lines")
    assert drop_boilerplate(table(spark, PAGE_SCHEMA, [])).collect() == []
