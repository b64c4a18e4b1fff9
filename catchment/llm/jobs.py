"""Jobs that apply a single operator to a corpus folder and return per-row results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from catchment.llm import bpe
from catchment.llm.decontamination import find_benchmark_items, match_benchmark_items
from catchment.llm.embeddings import find_near_duplicate_vectors
from catchment.llm.katz import KatzModel
from catchment.llm.language import fit_dictionaries, identify_languages
from catchment.llm.lines import drop_boilerplate
from catchment.llm.negatives import mine_hard_negatives
from catchment.llm.quality import score_quality
from catchment.llm.scratch import materialize
from catchment.llm.search import rank_documents
from catchment.llm.sharding import assign_shards
from catchment.llm.simhash import find_near_duplicates
from catchment.llm.substrings import drop_repeats
from catchment.llm.suffixes import drop_repeated_bytes
from catchment.llm.vocabulary import Vocabulary
from catchment.llm.words import WHITESPACE_CHARS
from catchment.sources.tables import Tables
from catchment.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB SQL equivalent of remove_boilerplate_lines with its default settings.
LINES_WITHOUT_BOILERPLATE_SQL = r"""
WITH
pages AS (
    SELECT *, string_split(text, chr(10)) AS parts,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
),
lines AS (
    SELECT doc_id, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM pages
),
judged AS (
    SELECT *, trim(line, e' \t\r') AS bare,
        count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS line_pages,
        bare != '' AND line_pages >= 5 AND line_pages / site_pages > 0.02 AS dropped
    FROM lines
)
SELECT doc_id, pages.source,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), min(text)[:0]) AS text,
    count(place)::INT AS n_lines, (count(*) FILTER (dropped))::INT AS n_dropped_lines
FROM pages LEFT JOIN judged USING (doc_id)
GROUP BY ALL
"""

# DuckDB SQL equivalent of search_for_benchmark_items with its default settings.
BEST_DOCUMENTS_SQL = r"""
WITH
texts AS (
    SELECT false AS asks, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
),
counts AS (
    SELECT asks, id, term, count(*) AS tf FROM (
        SELECT asks, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
),
postings AS (
    SELECT id AS doc_id, term, tf, count(DISTINCT id) OVER () AS docs,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        10 + 90 * sum(tf) OVER (PARTITION BY id) * docs // sum(tf) OVER () AS m
    FROM counts WHERE NOT asks
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM postings JOIN (SELECT id AS item_id, term FROM counts WHERE asks) USING (term)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""


class Corpus(Tables):
    """Reader for the tables in a corpus folder."""

    schemas = {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int, toxic int",
        "benchmark": "item_id bigint, text string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }

    def documents(self) -> DataFrame:
        return self.spread("documents", self.read("documents"))


def default_tokenizer(tokenizer_dir: str = "") -> bpe.Tokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    grouped = find_near_duplicates(
        Corpus(spark, data_dir).documents(), shingle_words, max_distance
    )
    return grouped.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts.

    Returns the shard manifest. Sizes include a 16-byte record header, and ``law`` names the
    balanced metric. ``grown_shard`` is null: it cannot be predicted, because assignment depends
    on shard load as well as the key.
    """
    manifest = (
        Corpus(spark, data_dir)
        .read("documents")
        .selectExpr(
            "doc_id",
            "coalesce(octet_length(text), 0) + 16L AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
            "xxhash64(text) AS text_hash",
        )
    )
    return assign_shards(materialize(manifest), shards, key="text_hash").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def katz_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score all documents with a Katz model and a unigram baseline, both trained on a 90% split."""
    docs = Corpus(spark, data_dir).documents()
    held_out = expr("crc32(string(doc_id)) % 10 = 0")
    vocabulary = Vocabulary.count(
        docs.where(~held_out), resolve_output_folder(spark, None)
    )
    train_blocks = vocabulary.encode(docs.where(~held_out))
    all_blocks = train_blocks.union(vocabulary.encode(docs.where(held_out)))
    scores = KatzModel.train(vocabulary, train_blocks, order).score(all_blocks)
    baseline = vocabulary.unigram_scores(all_blocks).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove duplicated passages; report words removed and a hash of each remaining text."""
    kept_words = f"array_join(regexp_extract_all(coalesce(text, ''), r'[^{WHITESPACE_CHARS}]+', 0), ' ')"
    return drop_repeats(Corpus(spark, data_dir).documents(), window).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({kept_words}, 256) AS kept_sha256"
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Count each vector's near duplicates by cosine similarity, keeping the first of each group."""
    corpus = Corpus(spark, data_dir)
    return find_near_duplicate_vectors(corpus.read_as_stored("embeddings"), threshold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report its best match's metrics.

    Ties between matches are broken by the lowest item id.
    """
    corpus = Corpus(spark, data_dir)
    matches = find_benchmark_items(
        corpus.documents(), corpus.read_as_stored("benchmark")
    )
    matches_by_doc = matches.groupBy(col("doc_id").alias("leaking")).agg(
        expr("count(DISTINCT item_id) AS n_items"),
        expr("max_by(struct(*), struct(overlap, answered, ~item_id)) AS best"),
    )
    docs = corpus.read("documents").join(
        matches_by_doc, expr("doc_id <=> leaking"), "left"
    )
    return docs.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.cosine",
        "best.overlap",
        "best.answered",
    )


def stock_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching documents for items whose wording is too common to prove contamination."""
    corpus = Corpus(spark, data_dir)
    matches = match_benchmark_items(
        corpus.documents(), corpus.read_as_stored("benchmark")
    )
    return (
        matches.where("NOT proven")
        .groupBy("item_id")
        .agg(expr("count(*) AS n_documents"))
    )


def predict_languages(
    spark: SparkSession, data_dir: str, min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language using dictionaries fitted on a 75% training split.

    ``lang_pred`` is the top prediction and ``score`` is its margin. ``accepted_lang`` is 'und'
    when the margin is below ``min_margin``.
    """
    docs = Corpus(spark, data_dir).documents()
    held_out = expr("crc32(string(doc_id)) % 4 = 2")
    return identify_languages(
        docs, fit_dictionaries(docs.where(~held_out)), min_margin
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        expr("best_lang AS lang_pred"),
        expr("margin AS score"),
        "accepted_lang",
    )


def remove_boilerplate_lines(
    spark: SparkSession, data_dir: str, ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Return every document with its source's boilerplate lines removed."""
    docs = Corpus(spark, data_dir).read("documents")
    cleaned = drop_boilerplate(docs, "source", ratio, min_pages)
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, returning checksums to verify both steps."""
    tokenizer = default_tokenizer(tokenizer_dir)
    docs = Corpus(spark, data_dir).documents()
    return bpe.round_trip(docs, tokenizer, packed=True).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with classifiers co-trained on the labels, and flag those to keep."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents(), corpus.read("labels"))
    return scored.select("doc_id", "keep", "quality_score", "toxic_score")


def search_for_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    corpus = Corpus(spark, data_dir)
    return rank_documents(corpus.documents(), corpus.read_as_stored("benchmark"), k)


def hard_negative_triplets(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_every``."""
    vectors = Corpus(spark, data_dir).read_as_stored("embeddings")
    return mine_hard_negatives(vectors, col("vec_id") % anchor_every == 0)


def remove_repeated_bytes(
    spark: SparkSession, data_dir: str, length: int = 400
) -> DataFrame:
    """Remove long duplicated byte spans; report bytes removed and a hash of each remaining text."""
    cleaned = drop_repeated_bytes(Corpus(spark, data_dir).documents(), length)
    return cleaned.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
