"""Exact phrase matching with rolling hashes, vectorised over a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from catchment.kernels.arrays import expand_ranges
from catchment.llm.lsa import TokenizedTexts
from catchment.llm.words import rolling_hashes


class PhraseIndex:
    """An index of n-grams of ``max_terms`` terms. Shorter multi-term texts are indexed whole."""

    def __init__(self, texts: TokenizedTexts, max_terms: int):
        sizes = np.minimum(np.diff(texts.offsets), max_terms)
        self._by_size = {}
        for size in np.unique(sizes[sizes > 1]).tolist():
            sources = np.flatnonzero(sizes == size)
            text_idx, pos = expand_ranges(
                texts.offsets[sources], texts.offsets[sources + 1] - size + 1
            )
            hashes = rolling_hashes(texts.terms, size)[pos].view(np.int64)
            hashes, sources = np.unique(np.stack([hashes, sources[text_idx]]), axis=1)
            unique_hashes, starts = np.unique(hashes, return_index=True)
            self._by_size[size] = (
                pd.Index(unique_hashes),
                np.append(starts, len(sources)),
                sources,
            )

    def find(self, texts: TokenizedTexts) -> Iterator[tuple[int, ...]]:
        """Yield (text index, word offset, source text index, hash, size) for every phrase match."""
        for size, (unique_hashes, starts, sources) in self._by_size.items():
            hashes = rolling_hashes(texts.terms, size).view(np.int64)
            phrase_idx = unique_hashes.get_indexer(hashes)
            pos = np.flatnonzero(phrase_idx >= 0)
            text_idx = np.searchsorted(texts.offsets, pos, "right") - 1
            pos, text_idx = (
                arr[pos + size <= texts.offsets[text_idx + 1]]
                for arr in (pos, text_idx)
            )
            hit_idx, entry_idx = expand_ranges(
                starts[phrase_idx[pos]], starts[phrase_idx[pos] + 1]
            )
            text_idx, pos = text_idx[hit_idx], pos[hit_idx]
            fields = (
                text_idx,
                pos - texts.offsets[text_idx],
                sources[entry_idx],
                hashes[pos],
            )
            yield from (
                (*hit, size) for hit in zip(*(field.tolist() for field in fields))
            )
