from __future__ import annotations

import numpy as np
import pyarrow as pa

from catchment.llm import lexicon
from catchment.llm.quality import TrainingConfig, co_train, score_quality, probabilities
from catchment.llm.views import CalibratedClassifier, RidgeLogisticRegression, sigmoid
from tests.llm.support import (
    FULL_DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def generate_corrupted_text(seed: int, kind: str) -> str:
    """Generate synthetic text with the given kind of corruption; 'grumph' is a placeholder toxic word."""
    words = generate_text(seed, 40 + seed % 80).split()
    variants = {
        "good": words,
        "rude": [*words[:9], "Grumph!", *words[9:]],
        "symbols": [f"{word}###" for word in words],
        "shouting": [word.upper() for word in words],
    }
    return " ".join(variants[kind])


def test_classifies_unlabelled_documents_correctly(tight):
    kinds = ["good", "good", "good", "rude", "symbols", "good", "shouting"] * 100
    rows = [
        (n, generate_corrupted_text(n, kind), "aa", f"s{n % 3}", 1)
        for n, kind in enumerate(kinds)
    ]
    labels = [
        (n, int(kinds[n] in ("good", "rude")), int(kinds[n] == "rude"))
        for n in range(400)
    ]
    scored_df = score_quality(
        table(tight, FULL_DOC_SCHEMA, rows),
        table(tight, LABEL_SCHEMA, labels),
        schedule=TrainingConfig(labelled_rows=300, rounds=1),
    )
    assert collect_sorted(scored_df.select("doc_id", "keep")) == [
        (doc_id, kind == "good") for doc_id, kind in enumerate(kinds)
    ]


def test_detects_toxicity_in_low_resource_language(spark):
    """In the synthetic rare language, each toxic word occurs only once and has the prefix 'zhwyx'."""

    def make_rare_text(seed: int, toxic: bool) -> str:
        toxic_words = [
            f"zhwyx{generate_text((seed, n), 3).replace(' ', '')}"
            for n in range(3 * toxic)
        ]
        return " ".join(
            [generate_text(seed, 60, "ba ko fu gi he jo ce wa"), *toxic_words]
        )

    common = [
        (generate_corrupted_text(n, "good" if n % 8 else "rude"), "aa", n % 8 == 0)
        for n in range(900)
    ]
    rare = [(make_rare_text(n, n % 8 == 0), "bb", n % 8 == 0) for n in range(120)]
    rows = list(enumerate(common + rare))
    docs_df = table(
        spark, FULL_DOC_SCHEMA, [(n, text, lang, "s", 1) for n, (text, lang, _) in rows]
    )
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, 1, int(toxic)) for n, (_, _, toxic) in rows[:940]]
    )
    scored_df = score_quality(
        docs_df, labels_df, schedule=TrainingConfig(labelled_rows=200, rounds=1)
    )
    assert collect_sorted(scored_df.select("doc_id", "keep")) == [
        (n, not toxic) for n, (_, _, toxic) in rows
    ]


def test_balanced_sampling_preserves_class_priors(spark):
    docs_df = table(
        spark,
        FULL_DOC_SCHEMA,
        [(n, generate_text(n, 30), "aa", "s", 1) for n in range(2_000)],
    )
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, 1, int(n % 10 == 0)) for n in range(2_000)]
    )
    scored_df = score_quality(
        docs_df, labels_df, schedule=TrainingConfig(labelled_rows=400, rounds=0)
    )
    assert 0.05 < scored_df.selectExpr("median(toxic_score)").first()[0] < 0.15


def test_co_training_propagates_pseudo_labels_between_views(spark):
    """Labels on symbol-heavy text propagate to uppercase text on the same site, then to a second site."""
    groups = [
        ("good", "fine"),
        ("symbols", "bad"),
        ("shouting", "bad"),
        ("shouting", "worse"),
    ]
    rows = [
        (n, generate_corrupted_text(n, groups[n % 4][0]), None, groups[n % 4][1], 1)
        for n in range(1_200)
    ]
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, 1 - n % 4, 0) for n in range(1_200) if n % 4 < 2]
    )
    eval_docs = [("shouting", "unseen"), ("good", "unseen"), ("good", "worse")]
    eval_docs = table(
        spark,
        FULL_DOC_SCHEMA,
        [(0, generate_corrupted_text(1, k), None, s, 1) for k, s in eval_docs],
    )

    def train_and_score(rounds: int) -> list[float]:
        docs_df = table(spark, FULL_DOC_SCHEMA, rows)
        config = TrainingConfig(rounds=rounds)
        model = co_train(docs_df, labels_df, ["quality"], ["source"], config)
        return [
            row[0][0]
            for row in eval_docs.select(probabilities(eval_docs, model)).collect()
        ]

    uppercase_score, clean_score, second_site_score = train_and_score(rounds=0)
    assert uppercase_score > 0.5 and second_site_score == clean_score
    uppercase_score, clean_score, second_site_score = train_and_score(rounds=2)
    assert uppercase_score < 0.1 and clean_score > 0.9 and second_site_score < 0.8


def test_content_view_learns_word_absent_from_labelled_data(spark):
    """On a toxic site, labelled texts contain 'grumph' and unlabelled ones the synthetic insult 'zyxxob'.

    Non-toxic texts end in a word of the same length, so style features cannot separate the classes.
    """
    cases = [
        ("kendor", "fine"),
        ("dorken", "fine"),
        ("grumph", "rude"),
        ("zyxxob", "rude"),
    ] * 300
    rows = [
        (n, f"{generate_text(n, 50)} {word}", None, site, 1)
        for n, (word, site) in enumerate(cases)
    ]
    docs_df = table(spark, FULL_DOC_SCHEMA, rows).where(
        "doc_id % 4 < 3 OR doc_id < 300"
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(n, 1, int(n % 4 == 2)) for n in range(1_200) if n % 4 < 3],
    )
    eval_docs = [
        (0, f"{generate_text(-1, 50)} {word}", None, "unseen", 1)
        for word in ("zyxxob", "qwyjib")
    ]
    eval_docs = table(spark, FULL_DOC_SCHEMA, eval_docs)

    def train_and_score(rounds: int) -> list[float]:
        model = co_train(
            docs_df, labels_df, ["toxic"], ["source"], TrainingConfig(rounds=rounds)
        )
        return [
            row[0][0]
            for row in eval_docs.select(probabilities(eval_docs, model)).collect()
        ]

    assert max(train_and_score(rounds=0)) < 0.1
    toxic_score, neutral_score = train_and_score(rounds=1)
    assert toxic_score > 0.9 and neutral_score < 0.1


def test_hinge_loss_solver_matches_gradient_descent():
    texts = [
        generate_text(n, 6, "ta re mo") + " grumph" * (n % 4 == 0) for n in range(40)
    ]
    tokenized = lexicon._TokenizedTexts(pa.array(texts))
    signs = np.where(np.arange(40) % 4, -1.0, 1)
    examples = tokenized.examples(tokenized.uses(np.ones((1, 40)))[0] > 0)
    scales = np.full(examples.words.width, 0.05)
    design_matrix = np.column_stack(
        [*map(examples.times, np.diag(scales)), np.ones(40)]
    )
    weights = np.zeros(len(scales) + 1)
    learning_rate = 1 / (np.linalg.norm(design_matrix, 2) ** 2 + 1)
    for _ in range(5_000):
        margin_violations = np.maximum(1 - signs * (design_matrix @ weights - 1), 0)
        weights += learning_rate * (
            design_matrix.T @ (signs * margin_violations) - weights
        )
    assert np.allclose(
        lexicon._minimize_hinge_loss(examples, scales, signs), weights[:-1], atol=0.02
    )


def test_calibration_corrects_overconfident_classifier():
    rng = np.random.default_rng(0)
    features = rng.normal(0, 1.5, (20_000, 1))
    labels = (rng.random(20_000) < sigmoid(features[:, 0])).astype(float)
    calibrated = CalibratedClassifier.fit(
        RidgeLogisticRegression(np.array([9.0]), 4.0), features, labels
    )
    assert np.allclose(
        sigmoid(calibrated.log_odds(features)), sigmoid(features[:, 0]), atol=0.02
    )


def test_handles_edge_cases_invalid_labels_and_empty_input(spark):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = table(
        spark, FULL_DOC_SCHEMA, [*rows, rows[3], (None, "words", "aa", "", -5)]
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(3, 0, None), (3, 1, None), (None, 0, 1), (99, 0, 1), (4, 7, 7)],
    )
    scored_df = score_quality(
        with_conflicting_columns(docs_df), labels_df, schedule=TrainingConfig(rounds=1)
    )
    assert collect_sorted(
        scored_df.select("doc_id", "quality_score", "toxic_score", "keep")
    ) == [
        (doc_id, 0.5, 0.5, doc_id not in (0, 1, 2))
        for doc_id in (*range(4), *range(3, 9), None)
    ]
    assert_columns_preserved(scored_df, "keep")
    assert (
        score_quality(
            docs_df.limit(0), labels_df, schedule=TrainingConfig(rounds=1)
        ).collect()
        == []
    )
