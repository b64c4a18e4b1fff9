"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is a sample of text in that language.
A document compresses best with the dictionary that already contains its words.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from catchment.llm.rows import SAFE_TEXT, batch_udf, pack_row, unpack_row
from catchment.llm.sampling import stratified_sample, greedy_fill_mask

UNDETERMINED = "und"
# Minimum number of texts that fit in a dictionary, and the text size assumed when sampling so
# that even short texts can fill it.
_LEAST_TEXTS, _SHORT_TEXT_BYTES = 8, 64
# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
_PIECE_BYTES = 4_096
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"


def fit_dictionaries(
    labelled_docs: DataFrame, dictionary_bytes: int = 128_000, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, most common language first.

    Each is filled up to ``dictionary_bytes`` with distinct whole texts, sampled by hash. A text
    larger than an eighth of that size is split into chunks, which are sampled as separate texts.
    Only ``text`` and ``lang`` are read, and rows with no language or no letters are skipped.
    Exceeding ``max_languages`` is an error, because every task holds all dictionaries in memory.
    """
    spark = labelled_docs.sparkSession
    max_bytes = max(1, dictionary_bytes // _LEAST_TEXTS)
    chunks = f"transform(sequence(1, length(data), {max_bytes}), at -> substr(data, at, {max_bytes}))"
    texts = (
        labelled_docs.where(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .selectExpr("string(lang) AS stratum", f"binary({SAFE_TEXT}) AS data")
        .selectExpr("stratum", f"explode({chunks}) AS data")
        .selectExpr(
            "*", "xxhash64(stratum, data) AS ticket", "length(data) + 1 AS bytes"
        )
    )
    sample_size = dictionary_bytes // _SHORT_TEXT_BYTES + _LEAST_TEXTS
    sample = stratified_sample(
        texts.drop("data"), sample_size, max_strata=max_languages
    )
    hashes = {
        language: group["ticket"][
            greedy_fill_mask(group["bytes"].to_numpy(), dictionary_bytes)
        ].tolist()
        for language, group in sample.groupby("stratum")
    }
    selected_keys = pa.table({"ticket": pa.array(chain(*hashes.values()), pa.int64())})
    selected_texts = texts.join(
        broadcast(spark.createDataFrame(selected_keys)), "ticket"
    )
    text_by_hash = dict(selected_texts.select("ticket", "data").distinct().collect())
    counts = labelled_docs.selectExpr("string(lang) AS lang").where(
        col("lang").isin(list(hashes))
    )
    counts = dict(counts.groupBy("lang").count().collect())
    return {
        language: b" ".join(
            _normalize_text(text_by_hash[key].decode(errors="ignore")) for key in keys
        )
        for language, keys in sorted(hashes.items(), key=lambda item: -counts[item[0]])
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add language prediction columns for each ``text``, replacing any with the same names.

    ``best_lang`` is the language that compresses the text best, with ties going to the earlier
    dictionary. ``margin``, from 0 to 1, is the size reduction relative to the runner-up.
    ``accepted_lang`` is ``best_lang``, or 'und' if the margin is below ``min_margin``. Both are
    'und', with margin 0, if the text is null or has no letters, or if there are no dictionaries.
    With a single dictionary the margin is 1.

    All rows are preserved, so empty input gives empty output, and only ``text`` is read. Texts
    are never truncated, and a task needs about ten times a text's size in memory.
    """
    classifier = _CompressionClassifier(dictionaries)
    predict = batch_udf(
        docs.sparkSession, classifier.judge, "struct<lang: string, margin: double>"
    )
    return unpack_row(
        pack_row(
            docs, predict(expr(f"if({_HAS_LETTER}, {SAFE_TEXT}, NULL)")).alias("best")
        ),
        best_lang="best.lang",
        margin="best.margin",
        accepted_lang=f"if(best.margin >= {min_margin}, best.lang, '{UNDETERMINED}')",
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase, collapse whitespace, and strip the digits and punctuation all languages share."""
    return b" ".join(text.lower().encode().translate(None, _IGNORED_BYTES).split())


class _CompressionClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._contents = list(dictionaries.values())

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, built lazily in the task because they cannot be pickled."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            6,
            min_match=5,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compressors = []
        for content in self._contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=settings)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=settings
                )
            )
        return compressors

    def judge(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang": pa.string(), "margin": pa.float64()})
        return pa.array(map(self._winner, texts.to_pylist()), result_type)

    def _winner(self, text: str | None) -> tuple[str, float]:
        if text is None or not self._languages:
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        chunks = [
            data[start : start + _PIECE_BYTES]
            for start in range(0, len(data), _PIECE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best, runner_up = sorted([*sizes, np.inf])[:2]
        return self._languages[sizes.index(best)], 1 - best / runner_up
