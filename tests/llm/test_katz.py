from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm import katz
from catchment.llm.backoff import ShardLayout, sum_by_key
from catchment.llm.gram_rows import GRAMS_PER_ROW, GramRows, explode_records, per_shard
from catchment.llm.katz import KatzModel
from catchment.llm.rows import map_batches
from catchment.llm.vocabulary import Block, Vocabulary, WordCounts
from tests.llm import brute
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, table

TRAINING_TEXTS = [generate_text(n, 5 + n % 60) for n in range(150)] + [
    "ta ta ta ta " * 10
] * 60


def train_model(
    spark, texts, model_dir, **train_options
) -> tuple[Vocabulary, KatzModel]:
    docs = documents(spark, texts)
    vocabulary = Vocabulary.count(docs, str(model_dir))
    return vocabulary, KatzModel.train(
        vocabulary, vocabulary.encode(docs), **train_options
    )


@pytest.mark.parametrize("order, shard_tokens", [(2, 100), (3, 7), (4, 100)])
def test_scores_match_reference_with_split_and_skewed_shards(
    tight, tmp_path, order, shard_tokens
):
    train_model(tight, TRAINING_TEXTS, tmp_path, order=order, shard_tokens=shard_tokens)
    assert not tight.read.parquet(f"{tmp_path}/crowded").isEmpty()
    vocabulary = Vocabulary(tight, str(tmp_path))
    assert vocabulary.counts.more_than(100) > 5

    texts = [
        *TRAINING_TEXTS[::9],
        *(generate_text(-n, 40) for n in range(1, 30)),
        "never seen TA",
        None,
    ]
    scores = KatzModel(vocabulary).score(
        vocabulary.encode(documents(tight, texts)), waves=2
    )
    reference = brute.KatzBackoffModel(TRAINING_TEXTS, order)
    assert dict(scores.collect()) == pytest.approx(
        dict(enumerate(map(reference.score, texts)))
    )


def test_shards_do_not_emit_one_row_per_document(spark, tmp_path, monkeypatch):
    vocabulary, model = train_model(spark, TRAINING_TEXTS, tmp_path, shard_tokens=1_000)
    row_counts = []

    def per_shard_spy(*args):
        df = per_shard(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(katz, "per_shard", per_shard_spy)
    texts = [generate_text(-n, 60) for n in range(1, 401)]
    reference = brute.KatzBackoffModel(TRAINING_TEXTS, 3)
    scores = model.score(vocabulary.encode(documents(spark, texts)), waves=1)
    assert dict(scores.collect()) == pytest.approx(
        dict(enumerate(map(reference.score, texts)))
    )
    assert max(row_counts) <= len(texts)


def test_training_shuffles_bigrams_of_unsplit_words_once(spark, tmp_path, monkeypatch):
    shuffle_counts = Counter()

    def per_shard_spy(rows, *args):
        shuffle_counts.update(
            explode_records(rows, "counts_2").select("before_1", "word").collect()
        )
        return per_shard(rows, *args)

    monkeypatch.setattr(katz, "per_shard", per_shard_spy)
    vocabulary, _ = train_model(spark, TRAINING_TEXTS, tmp_path, shard_tokens=1_000)
    num_split_words = vocabulary.counts.more_than(1_000)
    assert {
        count
        for bigram, count in shuffle_counts.items()
        if bigram.before_1 >= num_split_words
    } == {1}


def test_only_split_words_are_aggregated_before_shuffle():
    word_counts = WordCounts(np.array([0, 1, 3]), np.array([1_000, 1, 0]))
    block = Block(np.array([7]), np.array([1_002]), np.array([0] * 1_000 + [1, 2]))
    counts, num_unaggregated = [], 0
    for row in ShardLayout(word_counts, 2, 100).count_block(block).to_pylist():
        counts += row["count"] or []
        num_unaggregated += 0 if row["count"] else len(row["word"])
    assert (sorted(counts), num_unaggregated) == ([1, 999], 2)


def test_ids_are_written_as_plain_repeated_parquet_fields(spark, tmp_path):
    vocabulary, _ = train_model(spark, TRAINING_TEXTS, tmp_path)
    encoded = vocabulary.encode(documents(spark, TRAINING_TEXTS))
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat", None) is None
    trigram_files = tmp_path.glob("ngrams/part=counts_3/*/*.parquet")
    for path in [
        *trigram_files,
        *(uri.removeprefix("file://") for uri in encoded.inputFiles()),
    ]:
        assert (
            max(column.max_definition_level for column in pq.ParquetFile(path).schema)
            == 2
        )
    counts = pq.read_table(tmp_path / "ngrams/part=counts_3")["count"].to_pylist()
    assert sum(map(sum, counts)) == vocabulary.counts.tokens


def test_each_task_writes_one_trigram_file(spark, tmp_path):
    train_model(spark, TRAINING_TEXTS, tmp_path, shard_tokens=200)
    task_ids = [
        path.name[:10] for path in tmp_path.glob("ngrams/part=counts_3/*/*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) > 1


@given(st.lists(st.integers(0, 9), max_size=15))
def test_word_count_lookup_handles_any_number_of_ids(ids):
    word_counts = WordCounts(np.array([0, 1, 4, 9]), np.array([50, 3, 1, 0]))
    expected = [50, 3, 3, 3, 1, 1, 1, 1, 1, 0]
    assert word_counts.of(np.array(ids, np.int64)).tolist() == [
        expected[word_id] for word_id in ids
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([-(2**63), -1, 0, 2**22, 2**62])] * 3), max_size=40
    )
)
def test_sum_by_key_handles_negative_and_64_bit_keys(keys):
    result = sum_by_key(
        np.array([(*key, 1) for key in keys], np.int64).reshape(-1, 4).T, 3
    )
    assert result.T.tolist() == [
        [*key, total] for key, total in sorted(Counter(keys).items())
    ]


def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    vocabulary, model = train_model(spark, TRAINING_TEXTS, tmp_path)
    reference = brute.KatzBackoffModel(TRAINING_TEXTS, 3)
    words = {w for text in TRAINING_TEXTS for w in text.split()}
    contexts = [
        "",
        "ta ta",
        " ".join(TRAINING_TEXTS[7].split()[:2]),
        "unseen re",
        "unseen unseen",
    ]
    texts = [
        f"{context} {word}" for context in contexts for word in ["", "unseen", *words]
    ]
    scores = dict(model.score(vocabulary.encode(documents(spark, texts))).collect())
    totals = dict.fromkeys(contexts, 0.0)
    for doc_id, text in enumerate(texts):
        context, events = text.rpartition(" ")[0], reference.events(text)
        del events[len(context.split())]
        other_log_prob = sum(
            math.log10(reference.probability(*event)) for event in events
        )
        totals[context] += 10 ** (scores[doc_id] - other_log_prob)
    assert totals == pytest.approx(dict.fromkeys(contexts, 1), abs=1e-5)


def test_edge_case_rows_get_finite_scores(spark, tmp_path):
    docs = with_conflicting_columns(
        table(
            spark,
            DOC_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS, -2), (1, "One"), (None, "a")],
        )
    )
    vocabulary = Vocabulary.count(docs, str(tmp_path))
    blocks = vocabulary.encode(docs)
    reference = brute.KatzBackoffModel(EDGE_CASE_TEXTS, 3)
    assert collect_sorted(KatzModel.train(vocabulary, blocks).score(blocks)) == [
        (doc_id, pytest.approx(reference.score(text), rel=1e-4))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, -2)
    ]
    lengths = [len(brute.words(text)) + 1 for text in EDGE_CASE_TEXTS]
    unigram_rows = collect_sorted(vocabulary.unigram_scores(blocks))
    assert [row[1:3] for row in unigram_rows] == [
        (length, length) for length in lengths
    ]


def test_empty_model_gives_unknown_word_probability_one(spark, tmp_path):
    vocabulary, model = train_model(spark, [], tmp_path)
    assert collect_sorted(
        model.score(vocabulary.encode(documents(spark, ["a b"])))
    ) == [(0, 0.0)]
    assert model.score(vocabulary.encode(documents(spark, []))).collect() == []


def test_probability_and_backoff_tables_reproduce_reference_scores(spark, tmp_path):
    vocabulary, model = train_model(spark, TRAINING_TEXTS, tmp_path, shard_tokens=100)
    ids = dict(vocabulary.words.select("word", "word_id").collect())
    trigrams, bigrams = (model.probabilities(order).collect() for order in (3, 2))
    for ngrams in (trigrams, bigrams):
        assert sum(ngram["count"] for ngram in ngrams) == vocabulary.counts.tokens
    log_probs = {ngram[:-2]: ngram.log_probability for ngram in [*trigrams, *bigrams]}
    weights = {
        context[:-1]: context.log_weight
        for context in model.backoff_weights(3).collect()
    }

    reference = brute.KatzBackoffModel(TRAINING_TEXTS, 3)
    num_backoff_texts = 0
    for text in [*TRAINING_TEXTS[:20], *(f"ta {word} ta" for word in ids if word)]:
        tokens = [ids[word] for word in ["", "", *text.split(), ""]]
        ngrams = list(zip(tokens[1:], tokens, tokens[2:]))
        if all(ngram[::2] in log_probs for ngram in ngrams):
            token_scores = [
                log_probs.get(ngram, weights.get(ngram[:2], 0) + log_probs[ngram[::2]])
                for ngram in ngrams
            ]
            assert sum(token_scores) == pytest.approx(reference.score(text))
            num_backoff_texts += any(ngram not in log_probs for ngram in ngrams)
    assert num_backoff_texts > 5
    with pytest.raises(ValueError, match="orders 2 to 3"):
        model.probabilities(4)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**31, 2**40])] * 4), max_size=40)
)
def test_sum_by_key_returns_sorted_totals_for_large_ids(records):
    totals = Counter()
    for *key, value in records:
        totals[tuple(key)] += value
    result = sum_by_key(np.array(records, np.int64).reshape(-1, 4).T, 3)
    assert result.T.tolist() == [[*key, total] for key, total in sorted(totals.items())]


@pytest.mark.parametrize("id_type, first", [(pa.int32(), 0), (pa.int64(), 2**40)])
def test_packed_records_are_routed_by_shard_and_explode_to_rows(tight, id_type, first):
    row_builder = GramRows(2, id_type)
    ids = range(first, first + 30_000)

    def pack_batch(batch):
        values = batch["id"].to_numpy()[:, None] + np.arange(10_000)
        values = values.ravel()
        return row_builder.of(
            "counts_2", values % 3, np.stack([values, values + 1, -values])
        )

    def unpack_shard(shard, batches):
        for _, (values, _, _) in batches:
            yield pa.record_batch(
                {"shard": np.full(len(values), shard), "value": values}
            )

    packed = map_batches(
        tight.range(first, ids.stop, 10_000, 2), pack_batch, row_builder.schema
    )
    assert packed.selectExpr("max(size(word))").first()[0] == GRAMS_PER_ROW
    assert collect_sorted(explode_records(packed, "counts_2")) == sorted(
        (n % 3, n, n + 1, -n) for n in ids
    )
    unpacked = per_shard(packed, unpack_shard, "shard bigint, value bigint")
    assert collect_sorted(unpacked) == sorted((n % 3, n) for n in ids)
