from __future__ import annotations

from functools import partial
from itertools import permutations

import pytest
import zstandard

from catchment.llm.language import fit_dictionaries, identify_languages
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ta re mo li su ken",
    "bb": "sch ung ein ver keit ber",
    "cc": "жа ро ви не ку ля",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, generate_text(n, 200 - n, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(199)
    ]
    rows += [("aa", generate_text(0, 200, SYLLABLES["aa"]))] * 500
    rows += [(None, "x"), ("dd", None), ("dd", "1")]
    return fit_dictionaries(
        table(spark, LABELLED_SCHEMA, rows), dictionary_bytes=10_000
    )


def test_dictionaries_fill_up_to_size_limit_despite_duplicates(dictionaries):
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert all(9_900 < len(content) <= 10_000 for content in dictionaries.values())


def test_dictionaries_keep_texts_intact_and_sample_across_very_long_texts(spark):
    texts = [generate_text(n, 400) for n in range(40)]
    halves = ["first " * 20_000, "last " * 20_000]
    rows = [*(("aa", text) for text in texts), ("bb", "".join(halves))]
    fitted = fit_dictionaries(
        table(spark, LABELLED_SCHEMA, rows), dictionary_bytes=40_000
    )
    sampled_texts = [text for text in texts if text.encode() in fitted["aa"]]
    assert len(sampled_texts) > 12 and len(" ".join(sampled_texts)) == len(fitted["aa"])
    assert b"first first" in fitted["bb"] and b"last last" in fitted["bb"]


def test_prediction_matches_brute_force_compression(spark, dictionaries):
    def compressed_size(text: str, language: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(19, zstd_dict).compress(text.encode()))

    texts = [
        f"{generate_text(n, 2, SYLLABLES[minority_lang])} {generate_text(-n, 20 + n, SYLLABLES[majority_lang])}"
        for n, (minority_lang, majority_lang) in enumerate(
            [*permutations(SYLLABLES, 2)] * 3
        )
    ]
    result = (
        identify_languages(documents(spark, texts), dictionaries)
        .sort("doc_id")
        .collect()
    )
    assert [row.best_lang for row in result] == [
        min(dictionaries, key=partial(compressed_size, text)) for text in texts
    ]


def test_classifies_unseen_documents_using_their_full_text(spark, dictionaries):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(-n, 8 + n, SYLLABLES[lang]).title()
        for n, lang in enumerate(expected, 1)
    ]
    texts.append(
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(1, 20_000, SYLLABLES["bb"])
    )
    result = (
        identify_languages(documents(spark, texts), dictionaries)
        .sort("doc_id")
        .collect()
    )
    assert [row.accepted_lang for row in result] == [*expected, "bb"]


def test_low_margins_are_rejected_and_edge_case_rows_are_undetermined(
    spark, dictionaries
):
    docs = table(
        spark,
        DOC_SCHEMA,
        [*enumerate([*EDGE_CASE_TEXTS, "12 + 34"]), (None, "One"), (None, "One")],
    )
    result = identify_languages(with_conflicting_columns(docs), dictionaries)
    predictions = collect_sorted(
        result.select("doc_id", "best_lang", "accepted_lang", "margin")
    )
    assert [predictions[n][1:] for n in (0, 1, 2, 9)] == [("und", "und", 0)] * 4
    assert [predictions[n][1:] for n in (3, 10, 11)] == [("aa", "und", 0)] * 3
    assert all(0 <= margin <= 1 for *_, margin in predictions)
    assert_columns_preserved(result, "margin")


def test_zero_one_and_too_many_languages(spark, dictionaries):
    docs = documents(spark, ["some words"])
    assert fit_dictionaries(table(spark, LABELLED_SCHEMA, [])) == {}
    assert collect_sorted(identify_languages(docs, {}))[0][2:] == ("und", 0, "und")
    assert collect_sorted(identify_languages(docs, {"aa": b"a"}))[0][2:] == (
        "aa",
        1,
        "aa",
    )
    assert identify_languages(docs.limit(0), dictionaries).collect() == []
    many_languages = spark.range(257).selectExpr("id AS lang", "'a' AS text")
    with pytest.raises(ValueError, match="at most"):
        fit_dictionaries(many_languages)
    assert len(fit_dictionaries(many_languages, max_languages=300)) == 257
