"""Detect verbatim or paraphrased benchmark items in training documents.

Every two-passage *window* of every document is compared with the benchmark's windows by cosine
similarity, in one latent semantic space fitted on the whole corpus. Candidates are verified using
the longest common subsequence (LCS) of the item and the words around the window; a weak match
also requires the item's answer to appear there. Exact n-gram matches are looked up separately,
because the other words in a window can dilute its similarity. A short match is not treated as
contamination if it occurs in many texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from catchment.kernels.arrays import expand_ranges, run_starts
from catchment.llm.lsa import (
    PASSAGE_WORDS,
    TERM_BYTES,
    LsaConfig,
    TokenizedTexts,
    fit_term_vectors,
)
from catchment.llm.phrases import PhraseIndex
from catchment.llm.rows import SAFE_TEXT, batch_udf, select_id_and_text, release_memory
from catchment.llm.scratch import materialize, scratch_folder
from catchment.operators.joins import lookup_join
from catchment.session import task_count

_EVIDENCE_FIELDS = {
    "overlap": pa.float64(),
    "answered": pa.bool_(),
    "cosine": pa.float64(),
    "word": pa.int64(),
}
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        **_EVIDENCE_FIELDS,
        "proven": pa.bool_(),
    }
)
# ``row`` and ``item`` are surrogate keys. A candidate with a ``phrase`` counts only if it is rare.
_OF_DOCUMENT = ("row", "doc_id", "digest")
_OF_ITEM = ("item", "item_id")
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys([*_OF_DOCUMENT, *_OF_ITEM, "phrase", "phrase_words"], pa.int64())
    | _EVIDENCE_FIELDS
)
_WINDOW_WORDS = 2 * PASSAGE_WORDS
_WINDOWS_AT_ONCE, _COSINES_AT_ONCE = 1_024, 2**22
_WORDS_PER_PART = 2**21
_MARK_BITS, _MOST_MARKS = 64, 2**23


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    A window is a candidate if its similarity reaches ``min_cosine``. The overlap is the fraction
    of the item's words that appear in order near the window. It must cover ``min_words`` words and
    reach ``copy_overlap``, or ``paraphrase_overlap`` if the answer also appears. If an item has no
    answer, its last ``answer_words`` words are used instead. An exact match of any ``run_words``
    consecutive words of an item, or all of a shorter item, counts regardless of cosine and overlap.

    An exact match alone, or an overlap of fewer than ``run_words`` words, may be a common phrase.
    It confirms contamination only if the item's explicit answer is nearby or the phrase is rare.
    For each word after the first, a rare phrase may occur in ``rare_texts`` distinct texts or in a
    ``rare_share`` fraction of all documents, whichever is greater.
    """

    min_cosine: float = 0.4
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_words: int = 4
    min_words: int = 6
    run_words: int = 13
    rare_texts: int = 4
    rare_share: float = 1e-6


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return only the confirmed (``proven``) matches from ``match_benchmark_items``."""
    return (
        match_benchmark_items(docs, benchmark, **kwargs).where("proven").drop("proven")
    )


def match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: MatchCriteria = MatchCriteria(),
    lsa_config: LsaConfig = LsaConfig(),
    block_words: int = 1_000_000,
) -> DataFrame:
    """Return one row for each matching pair of document and ``benchmark`` item.

    The benchmark has ``item_id``, ``text`` and an optional ``answer``. Case and punctuation are
    ignored. Each row reports the best ``overlap``, whether the answer appears there (``answered``),
    and the window's ``cosine`` and starting ``word``; ties go to the last window. ``proven`` is
    false if the match depends on a phrase that is too common in the corpus.

    A benchmark of up to ``block_words`` words is copied to every task. A larger one is matched in
    blocks of that size, using the same LSA space and the same single pass, with the same result.

    Null texts, empty texts and one-word items never match, and empty input gives no rows. Ids are
    passed through: null ids stay null, and duplicate documents produce duplicate rows. Items are
    deduplicated. Other columns are ignored. Texts are never truncated; a task needs about twenty
    times a text's size in memory.
    """
    spark = docs.sparkSession
    tokenize_udf = batch_udf(
        spark, lambda texts: TokenizedTexts.of(texts).packed(), "binary"
    )
    answer_expr = (
        "make_valid_utf8(string(answer))" if "answer" in benchmark.columns else "NULL"
    )
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id",
        f"{SAFE_TEXT} AS text",
        f"coalesce({answer_expr}, '') AS answer",
    )
    items = items.distinct().select(
        expr("xxhash64(*) AS item"),
        "item_id",
        tokenize_udf("text").alias("terms"),
        tokenize_udf("answer").alias("answer"),
    )
    corpus = select_id_and_text(docs).select(
        expr("monotonically_increasing_id() AS row"),
        "doc_id",
        expr("xxhash64(text) AS digest"),
        tokenize_udf("text").alias("terms"),
    )
    with scratch_folder(spark) as scratch_dir:
        items = materialize(items, f"{scratch_dir}/items").where(
            f"length(terms) > {TERM_BYTES}"
        )
        (benchmark_bytes,) = items.selectExpr(
            "sum(length(terms) + length(answer))"
        ).first()
        if not benchmark_bytes:
            return spark.createDataFrame(_MATCH_SCHEMA.empty_table())
        corpus = materialize(corpus, f"{scratch_dir}/corpus")
        matcher = _BenchmarkMatcher(
            evidence, fit_term_vectors(corpus, items, lsa_config)
        )
        candidates = _meet(
            corpus,
            items,
            matcher,
            blocks=-(-benchmark_bytes // (TERM_BYTES * block_words)),
        )
        candidates = materialize(candidates, f"{scratch_dir}/finds")
        max_texts_per_word = max(
            evidence.rare_texts, evidence.rare_share * corpus.count()
        )
        return materialize(_best_matches(candidates, max_texts_per_word))


def _meet(
    corpus: DataFrame, items: DataFrame, matcher: _BenchmarkMatcher, blocks: int
) -> DataFrame:
    """Search every document for every item."""
    schema = from_arrow_schema(_CANDIDATE_SCHEMA)
    if blocks == 1:
        item_side = items.toArrow()
        return corpus.mapInArrow(lambda batches: matcher(batches, item_side), schema)

    def match_partition(partition: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            matcher(partition.to_batches(), block) if len(block) else [],
            _CANDIDATE_SCHEMA,
        )

    (corpus_bytes,) = corpus.selectExpr("coalesce(sum(length(terms)), 0)").first()
    num_partitions = corpus_bytes // (TERM_BYTES * _WORDS_PER_PART) + 1
    num_tasks = max(task_count(corpus.sparkSession), num_partitions * blocks // 4)
    corpus_side, item_side = (
        df.selectExpr("*", f"{part_expr} AS part", f"{block_expr} AS block")
        .repartition(num_tasks, "part", "block")
        .groupBy("part", "block")
        for df, part_expr, block_expr in (
            (
                corpus,
                f"pmod(xxhash64(row), {num_partitions})",
                f"explode(sequence(0L, {blocks - 1}))",
            ),
            (
                items,
                f"explode(sequence(0L, {num_partitions - 1}))",
                f"pmod(item, {blocks})",
            ),
        )
    )
    return corpus_side.cogroup(item_side).applyInArrow(match_partition, schema)


def _best_matches(candidates: DataFrame, max_texts_per_word: float) -> DataFrame:
    text_count = expr("count(DISTINCT digest) AS texts")
    phrase_matches = candidates.where("phrase IS NOT NULL")
    flagged = lookup_join(
        phrase_matches, phrase_matches.groupBy("phrase").agg(text_count), ["phrase"]
    ).selectExpr(
        *candidates.columns,
        f"texts <= (phrase_words - 1) * {max_texts_per_word} AS proven",
    )
    return (
        flagged.union(candidates.where("phrase IS NULL").selectExpr("*", "true"))
        .groupBy("row", "doc_id", *_OF_ITEM)
        .agg(F.max(struct("proven", *_EVIDENCE_FIELDS)).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .select(_MATCH_SCHEMA.names)
    )


def lcs_length(
    position_masks: dict[int, int], length: int, other: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm.

    ``position_masks`` maps each term in a sequence of ``length`` terms to its position bitmask.
    """
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(position_masks.get, other)):
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return length - (unmatched & full_mask).bit_count()


def build_position_masks(terms: Sequence[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for pos, term in enumerate(terms):
        masks[term] = masks.get(term, 0) | 1 << pos
    return masks


@dataclass(frozen=True)
class _BenchmarkMatcher:
    evidence: MatchCriteria
    term_vectors: np.ndarray

    def __call__(
        self, docs: Iterable[pa.RecordBatch], items: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        (block,) = items.sort_by("item").combine_chunks().to_batches()
        yield from map(
            _ItemBlock(block, self.evidence, self.term_vectors).finds_in, docs
        )
        release_memory()


class _ItemBlock:
    """A block of benchmark items, indexed within a task for matching against document batches."""

    def __init__(
        self, items: pa.RecordBatch, evidence: MatchCriteria, term_vectors: np.ndarray
    ):
        self._evidence = evidence
        self._term_vectors = term_vectors
        self._names = list(zip(*(items[name].to_pylist() for name in _OF_ITEM)))
        self._texts = TokenizedTexts.read(items["terms"])
        self._answers = TokenizedTexts.read(items["answer"])
        self._phrases = PhraseIndex(self._texts, evidence.run_words)
        self._places = {}
        windows = self._texts.windows(term_vectors, _WINDOWS_AT_ONCE)
        self._owners, _, self._targets = map(np.concatenate, zip(*windows))
        self._firsts = np.searchsorted(self._owners, np.arange(len(items) + 1))

        self._lengths = np.diff(self._texts.offsets)
        self._reaches = self._lengths + np.diff(self._answers.offsets)
        item, pos = expand_ranges(0 * self._lengths, self._lengths)
        self._marks = np.zeros(
            min(64 << len(item).bit_length(), _MOST_MARKS), np.uint64
        )
        bits = 1 << (pos % _MARK_BITS).astype(np.uint64)
        np.bitwise_or.at(self._marks, self._mark_of(item, self._texts.terms), bits)

    def _mark_of(self, item: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return (terms + item) & (len(self._marks) - 1)

    def _have_enough_words(
        self, docs: TokenizedTexts, doc: np.ndarray, item: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that could reach the minimum overlap, ignoring order.

        Each word sets the bits of its positions in the item. Hash collisions only add bits, so
        there are no false negatives.
        """
        start = docs.offsets[doc] + start
        margin = self._reaches[item]
        length = self._lengths[item]
        context_start = np.maximum(start - margin, docs.offsets[doc])
        context_stop = np.minimum(start + _WINDOW_WORDS + margin, docs.offsets[doc + 1])
        matched_bits = np.zeros(len(doc), self._marks.dtype)
        for chunk in np.array_split(
            np.arange(len(doc)), (context_stop - context_start).sum() // 2**16 + 1
        ):
            candidate, word_pos = expand_ranges(
                context_start[chunk], context_stop[chunk]
            )
            masks = self._marks.take(
                self._mark_of(item[chunk][candidate], docs.terms.take(word_pos))
            )
            matched_bits[chunk] = np.bitwise_or.reduceat(
                masks, np.flatnonzero(run_starts(candidate))
            )
        upper_bound = np.bitwise_count(matched_bits) * (length // _MARK_BITS)
        upper_bound += np.bitwise_count(
            matched_bits & (1 << (length % _MARK_BITS).astype(matched_bits.dtype)) - 1
        )
        return upper_bound >= self._evidence.paraphrase_overlap * length

    def finds_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best window per document and item, or per phrase if only phrases match."""
        docs = TokenizedTexts.read(batch["terms"])
        best_scores = {}
        for doc, item, start, cosine, exact_matches in self._candidates(docs):
            if confirmed := self._confirm(item, docs[doc], start, exact_matches):
                overlap, has_answer, phrases = confirmed
                score = overlap, has_answer, round(min(cosine, 1.0), 4), start
                for phrase in phrases:
                    best_scores[doc, item, phrase] = max(
                        score, best_scores.get((doc, item, phrase), ())
                    )
        doc_keys = list(zip(*(batch[name].to_pylist() for name in _OF_DOCUMENT)))
        rows = [
            (*doc_keys[doc], *self._names[item], *(phrase or (None, None)), *score)
            for (doc, item, phrase), score in best_scores.items()
            if phrase is None or (doc, item, None) not in best_scores
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CANDIDATE_SCHEMA))
        )

    def _candidates(self, docs: TokenizedTexts) -> Iterator[tuple]:
        """Yield (document, item, start word, cosine, exact matches) for each candidate window."""
        exact_matches = defaultdict(lambda: defaultdict(set))
        last_starts = np.maximum(np.diff(docs.offsets) - PASSAGE_WORDS - 1, 0).tolist()
        for doc, word_pos, item, *phrase in self._phrases.find(docs):
            start = min(word_pos, last_starts[doc]) // PASSAGE_WORDS * PASSAGE_WORDS
            exact_matches[doc, start][item].add(tuple(phrase))
        exact_match_docs = np.unique([doc for doc, _ in exact_matches])

        batch_size = min(_WINDOWS_AT_ONCE, _COSINES_AT_ONCE // len(self._owners) + 1)
        for doc_indices, starts, window_vectors in docs.windows(
            self._term_vectors, batch_size
        ):
            cosines = window_vectors @ self._targets.T
            similar_indices = np.flatnonzero(cosines >= self._evidence.min_cosine)
            window, target = np.divmod(similar_indices, len(self._owners))
            fields = (
                doc_indices[window],
                self._owners[target],
                starts[window],
                cosines.flat[similar_indices],
            )
            is_candidate = self._have_enough_words(docs, *fields[:3])
            yield from (
                (*row, ())
                for row in zip(*(field[is_candidate].tolist() for field in fields))
            )
            for window in np.flatnonzero(np.isin(doc_indices, exact_match_docs)):
                doc, start = int(doc_indices[window]), int(starts[window])
                for item, phrases in exact_matches.get((doc, start), {}).items():
                    cosine = cosines[
                        window, self._firsts[item] : self._firsts[item + 1]
                    ].max()
                    yield doc, item, start, float(cosine), phrases

    def _confirm(
        self, item: int, doc_terms: np.ndarray, start: int, exact_matches: Iterable
    ) -> tuple | None:
        """Verify an item against the words around a window.

        Returns (overlap, has_answer, phrases), or None if the candidate is rejected outright. The
        match depends on the rarity of the listed phrases; ``[None]`` means it is unconditional.
        """
        item_terms = self._texts[item]
        explicit_answer = self._answers[item]
        criteria = self._evidence
        if item not in self._places:
            self._places[item] = build_position_masks(item_terms.tolist())
        margin = self._reaches[item]
        context = doc_terms[
            max(start - margin, 0) : start + _WINDOW_WORDS + margin
        ].tolist()
        num_matched = lcs_length(self._places[item], len(item_terms), context)
        overlap = num_matched / len(item_terms)
        is_similar = (
            num_matched >= criteria.min_words and overlap >= criteria.paraphrase_overlap
        )
        if not (is_similar or exact_matches):
            return None
        answer = (
            explicit_answer
            if len(explicit_answer)
            else item_terms[-criteria.answer_words :]
        ).tolist()
        has_answer = any(
            context[i : i + len(answer)] == answer for i in range(len(context))
        )
        is_similar = is_similar and (has_answer or overlap >= criteria.copy_overlap)
        if (has_answer and len(explicit_answer)) or (
            is_similar and num_matched >= criteria.run_words
        ):
            return overlap, has_answer, [None]
        fuzzy_matches = [(self._names[item][0], num_matched)] if is_similar else []
        return overlap, has_answer, [*exact_matches, *fuzzy_matches]
