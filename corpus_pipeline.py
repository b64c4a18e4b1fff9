"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve their input columns, regardless of name. Every stage returns an empty DataFrame for
empty input and handles texts of any length without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catchment.llm import bpe
from catchment.llm.decontamination import find_benchmark_items
from catchment.llm.jobs import Corpus, default_tokenizer
from catchment.llm.lines import drop_boilerplate
from catchment.llm.quality import score_quality
from catchment.llm.rows import pack_row, deduplicate_by_id, unpack_row, exclude_ids
from catchment.llm.simhash import find_near_duplicates
from catchment.sources.workspace import TableCache, resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifiers reject: low quality, toxic or with no words.

    Null ids, null metadata, duplicate rows and extra columns do not affect the result.
    """
    packed_df = pack_row(docs, "doc_id", "text", "source", "lang", "n_chars")
    return unpack_row(
        score_quality(packed_df, Corpus(spark, sf_dir).read("labels")).where("keep")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for modified rows.

    All rows and extra columns are preserved. Null texts stay null; null sources count as one site.
    """
    return unpack_row(
        drop_boilerplate(pack_row(docs, "doc_id", "text", "source")),
        text="text",
        n_chars="if(n_dropped_lines > 0, length(text), row.n_chars)",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null ids are dropped.

    Null and blank texts form a single group. Extra columns are preserved.
    """
    docs = deduplicate_by_id(docs)
    duplicate_groups = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return exclude_ids(docs, duplicate_groups.where("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, and any rows that share their id.

    Null and empty texts, duplicate rows and extra columns are preserved.
    """
    benchmark = Corpus(spark, sf_dir).read_as_stored("benchmark")
    return exclude_ids(docs, find_benchmark_items(docs, benchmark))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that they decode back to the original.

    Null texts yield no tokens. Duplicate rows are preserved and extra columns are dropped.
    """
    return bpe.round_trip(docs, default_tokenizer()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded_text = coalesce(text, '') AS round_trip_ok",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, saving each stage's output under its name.

    When rerun with the same ``out_dir`` and unchanged inputs, the pipeline resumes after the last
    completed stage.
    """
    corpus = Corpus(spark, sf_dir)
    version = corpus.versions("documents", "labels", "benchmark"), default_tokenizer()
    cache = TableCache(spark, resolve_output_folder(spark, out_dir), version)
    docs = corpus.documents()
    for name, stage in STAGES:
        docs = cache.keep(name, partial(stage, spark, docs, sf_dir))
    return docs
