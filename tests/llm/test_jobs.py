"""End-to-end tests of every corpus job and the pipeline on a complete dataset."""

from __future__ import annotations

import math
import os
import re
import shutil
import zlib
from collections import Counter
from functools import partial
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from catchment.llm import jobs
from catchment.llm.__main__ import main
from tests.llm import brute
from tests.llm.support import (
    FULL_DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted, table


@pytest.fixture(scope="module")
def corpus(data_dir) -> pd.DataFrame:
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    return (
        docs.merge(labels, how="left")
        .set_index("doc_id")
        .sort_index()
        .fillna({"text": ""})
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def find_contaminated_docs(
    texts: pd.Series, data_dir: str, ngram_size: int
) -> set[int]:
    """Return IDs of documents containing a benchmark word n-gram, or all of a shorter item."""
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text.dropna()
    items = [re.findall(r"\w+", item.lower()) for item in items]
    starts = (
        (item, pos)
        for item in items
        for pos in range(max(len(item) - ngram_size + 1, 1))
    )
    ngrams = {" ".join(item[pos : pos + ngram_size]) for item, pos in starts}
    normalized = {
        doc_id: " ".join(re.findall(r"\w+", text.lower()))
        for doc_id, text in texts.items()
    }
    return {
        doc_id
        for doc_id, text in normalized.items()
        if any(ngram in text for ngram in ngrams)
    }


def test_simhash_groups(spark, data_dir, corpus):
    fingerprints = {doc_id: brute.simhash(text) for doc_id, text in corpus.text.items()}
    groups = brute.hamming_groups(fingerprints, 2)
    assert collect_sorted(jobs.simhash_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_shard_documents_via_cli(spark, data_dir, corpus, tmp_path):
    main(["shard_documents", "--data-dir", data_dir, "--out-dir", str(tmp_path)])
    result = to_pandas(spark.read.parquet(f"{tmp_path}/results/shard_documents"))
    assert result["size"].tolist() == [len(text.encode()) + 16 for text in corpus.text]
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in corpus.text
    ]
    slots = result.groupby("shard").slot
    assert list(slots.groups) == list(range(40)) and np.ptp(slots.size()) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots))) for _, shard_slots in slots
    )
    assert result.groupby(corpus.text.replace("", None)).shard.nunique().max() == 1


def test_katz_scores(spark, data_dir, corpus):
    result = to_pandas(jobs.katz_scores(spark, data_dir))
    held_out = np.array([hash_bucket(doc_id, 10) == 0 for doc_id in corpus.index])
    tokens = corpus.text.map(lambda text: [*brute.lowercase_words(text), brute.END])
    counts = Counter(token for text in tokens[~held_out] for token in text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert result.held_out.tolist() == held_out.tolist()
    assert result.n_tokens.tolist() == tokens.map(len).tolist()
    assert result.n_known.tolist() == [
        sum(token in counts for token in text) for text in tokens
    ]
    assert set(result.train_tokens) == {counts.total()}
    assert result.base_score.tolist() == pytest.approx(
        [
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in text)
            for text in tokens
        ]
    )
    reference = brute.KatzBackoffModel(corpus.text[~held_out], 3)
    assert result.score.tolist() == pytest.approx(
        corpus.text.map(reference.score).tolist(), 1e-5
    )
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_remove_repeated_passages(spark, data_dir, corpus):
    deduplicated = brute.deduplicate_word_windows(corpus.text.to_dict(), 35)
    word_counts = corpus.text.map(lambda text: len(brute.words(text)))
    assert collect_sorted(jobs.remove_repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            count,
            count - len(deduplicated[doc_id]),
            digest(" ".join(deduplicated[doc_id]).encode()),
        )
        for doc_id, count in word_counts.items()
    ]


def test_embedding_groups(spark, tiny_data_dir):
    vectors = pd.read_parquet(f"{tiny_data_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = brute.cosine_groups(np.stack(vectors.embedding).astype(float), 0.45)
    assert any(degree for _, degree, *_ in expected)
    assert (
        collect_sorted(jobs.embedding_groups(spark, tiny_data_dir, threshold=0.45))
        == expected
    )
    expected = brute.cosine_groups(np.stack(vectors.embedding).astype(float), 0.9)
    assert collect_sorted(jobs.embedding_groups(spark, tiny_data_dir)) == expected


def test_benchmark_leaks(spark, data_dir, corpus):
    result = to_pandas(jobs.benchmark_leaks(spark, data_dir))
    full_matches, partial_matches = (
        find_contaminated_docs(corpus.text, data_dir, n) for n in (1_000, 8)
    )
    assert result.index.equals(corpus.index)
    assert (
        set()
        < full_matches
        <= set(result.index[result.contaminated])
        <= partial_matches
    )


def test_leak_reports_cover_null_ids_tied_items_and_common_phrases(spark, tmp_path):
    item = generate_text("item", 30)
    rows = [(None, item), *((n, f"of course {generate_text(n, 30)}") for n in range(9))]
    pq.write_table(
        table(spark, FULL_DOC_SCHEMA, rows).toArrow(), tmp_path / "documents.parquet"
    )
    items = {"item_id": [7, 5, 6], "text": [item, item, "Of course"]}
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    contaminated = jobs.benchmark_leaks(spark, str(tmp_path)).where("contaminated")
    assert collect_sorted(contaminated.select("doc_id", "n_items", "item_id")) == [
        (None, 2, 5)
    ]
    assert collect_sorted(jobs.stock_benchmark_items(spark, str(tmp_path))) == [(6, 9)]


def test_predict_languages(spark, data_dir, corpus):
    result = to_pandas(jobs.predict_languages(spark, data_dir))
    assert result.held_out.tolist() == [
        hash_bucket(doc_id, 4) == 2 for doc_id in corpus.index
    ]
    eval_mask = result.held_out & corpus.lang.notna() & (corpus.text != "")
    assert (result.lang_pred == corpus.lang)[eval_mask].mean() > 0.97
    assert result.score.between(0, 1).all()


def test_remove_boilerplate_lines(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = jobs.remove_boilerplate_lines(spark, data_dir).toArrow()
    assert sum(result["n_dropped_lines"].to_pylist()) > 0
    assert_same_table(
        result, conn.sql(jobs.LINES_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    )


def test_token_round_trip(spark, data_dir, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    encodings = tokenizers.Tokenizer.from_file(path).encode_batch(corpus.text.tolist())
    assert collect_sorted(jobs.token_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(encoding),
            digest(np.array(encoding.ids, "<u4").tobytes()),
            digest(text.encode()),
        )
        for (doc_id, text), encoding in zip(corpus.text.items(), encodings)
    ]


def test_quality_scores_on_held_out_labels(spark, data_dir, corpus, tmp_path):
    os.symlink(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    result = to_pandas(jobs.quality_scores(spark, str(tmp_path))).join(corpus)
    held_out = result[(result.index % 4 == 0) & (result.text != "")].dropna(
        subset=["quality", "toxic"]
    )
    assert ((held_out.quality_score >= 0.5) == held_out.quality).mean() > 0.97
    assert held_out.keep[(held_out.quality == 1) & (held_out.toxic == 0)].mean() > 0.97


@pytest.mark.parametrize(
    "scale, given", [("sf0.01", "true"), ("sf0.1", "doc_id % 2 = 1")]
)
def test_detects_toxic_text_in_every_language(spark, tmp_path, scale, given):
    """The larger dataset has enough labels to evaluate on a held-out half alone."""
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    os.symlink(f"{dataset_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    labels.where(given).write.parquet(f"{tmp_path}/labels.parquet")
    eval_labels = labels if given == "true" else labels.where(f"NOT ({given})")
    languages = spark.read.parquet(f"{dataset_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    result = jobs.quality_scores(spark, str(tmp_path)).join(languages, "doc_id")
    result = to_pandas(result.join(eval_labels.where("quality = 1"), "doc_id"))
    flag_rates = (result.toxic_score > 0.5).groupby([result.toxic, result.lang]).mean()
    assert len(flag_rates[1]) == 4 and flag_rates[1].min() > 0.9
    assert flag_rates[0].max() < 0.03


def test_search_for_benchmark_items(spark, data_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(jobs.BEST_DOCUMENTS_SQL).to_arrow_table()
    assert_same_table(
        jobs.search_for_benchmark_items(spark, data_dir).toArrow(), expected
    )


def test_hard_negative_triplets(spark, data_dir):
    rows = duckdb.read_parquet(f"{data_dir}/embeddings.parquet")
    rows = rows.select("vec_id, embedding, label").fetchall()
    expected = brute.hard_negatives(rows, [row[0] for row in rows if row[0] % 20 == 0])
    assert (
        expected
        and collect_sorted(jobs.hard_negative_triplets(spark, data_dir, 20)) == expected
    )


def test_remove_repeated_bytes(spark, data_dir, corpus):
    sizes = [len(text.encode()) for text in corpus.text]
    cleaned = brute.remove_repeated_bytes(corpus.text.tolist(), 400)
    assert collect_sorted(jobs.remove_repeated_bytes(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            digest(deduplicated),
        )
        for doc_id, size, (removed_spans, deduplicated) in zip(
            corpus.index, sizes, cleaned
        )
    ]


def test_pipeline_applies_every_stage(spark, data_dir, corpus, tmp_path):
    encoded = to_pandas(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    filtered, cleaned, deduplicated, decontaminated = (
        to_pandas(spark.read.parquet(f"{tmp_path}/{name}/*"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    passed_filter = pd.Series(corpus.index.isin(filtered.index), corpus.index)
    assert passed_filter[corpus.quality == 0].mean() < 0.05
    assert (
        passed_filter[
            (corpus.quality == 1) & (corpus.toxic == 0) & (corpus.text != "")
        ].mean()
        > 0.98
    )

    changed = cleaned[cleaned.text != filtered.text]
    assert len(changed) and changed.n_chars.tolist() == changed.text.map(len).tolist()
    fingerprints = {
        doc_id: brute.simhash(text) for doc_id, text in cleaned.text.items()
    }
    assert (
        set(deduplicated.index)
        == set(brute.hamming_groups(fingerprints, 2).values())
        < set(cleaned.index)
    )
    full_matches, partial_matches = (
        find_contaminated_docs(deduplicated.text, data_dir, n) for n in (1_000, 8)
    )
    assert (
        set()
        < full_matches
        <= set(deduplicated.index) - set(decontaminated.index)
        <= partial_matches
    )
    assert list(decontaminated) == ["text", "lang", "source", "n_chars"]
    assert encoded.index.equals(decontaminated.index) and encoded.round_trip_ok.all()


def test_pipeline_resumes_after_last_completed_stage(
    spark, tiny_data_dir, tmp_path, monkeypatch
):
    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{tiny_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    started_stages = []

    def fake_stage(name, _, docs, sf_dir):
        started_stages.append(name)
        return (
            docs.where("raise_error('stopped') IS NULL")
            if started_stages == ["a", "b"]
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(fake_stage, name)) for name in "abc"]
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(Exception, match="stopped"):
        run()
    assert run().count() == run().count() > 0 and started_stages == [*"abbc"]
    os.utime(tmp_path / "labels.parquet", (0, 0))
    run()
    assert started_stages == [*"abbcabc"]


EDGE_CASE_ROWS = [
    *((-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (-4, EDGE_CASE_TEXTS[3], None, None, None),
    (None, "words", "aa", "", -5),
]


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_good_documents, EDGE_CASE_ROWS[3:]),
        (corpus_pipeline.strip_boilerplate, EDGE_CASE_ROWS),
        (corpus_pipeline.keep_one_of_each_group, EDGE_CASE_ROWS[2:9]),
        (corpus_pipeline.drop_benchmark_leaks, EDGE_CASE_ROWS[:8] + EDGE_CASE_ROWS[9:]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_cleaning_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, stage, kept
):
    """No label matches these rows, and the only benchmark item is a suffix of the longest text."""
    item = " ".join(EDGE_CASE_TEXTS[8].split()[-20:])
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    labels = table(spark, jobs.Corpus.schemas["labels"], [(1, 0, 1)])
    pq.write_table(labels.toArrow(), tmp_path / "labels.parquet")
    docs = with_conflicting_columns(table(spark, FULL_DOC_SCHEMA, EDGE_CASE_ROWS))
    result = stage(spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result) == collect_sorted(
        with_conflicting_columns(table(spark, FULL_DOC_SCHEMA, kept))
    )
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_encode_tokens_handles_edge_case_rows_and_empty_input(spark, tiny_data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    reference = tokenizers.Tokenizer.from_file(path)
    docs = table(spark, FULL_DOC_SCHEMA, EDGE_CASE_ROWS)
    assert collect_sorted(
        corpus_pipeline.encode_tokens(
            spark, with_conflicting_columns(docs), tiny_data_dir
        )
    ) == [
        (doc_id, lang, source, ids := reference.encode(text or "").ids, len(ids), True)
        for doc_id, text, lang, source, _ in collect_sorted(docs)
    ]
    assert (
        corpus_pipeline.encode_tokens(spark, docs.limit(0), tiny_data_dir).collect()
        == []
    )
