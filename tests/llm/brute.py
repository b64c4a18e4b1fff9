"""Brute-force reference implementations of the text operators, for small inputs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

END = ("end",)
START = ("start",)
UNKNOWN = ("unknown",)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = lowercase_words(text)
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(ids, edges) -> dict:
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def hamming_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = (
        ids[np.bitwise_count(values ^ value) <= max_distance].tolist()
        for value in values
    )
    return connected_components(
        fingerprints,
        ((a, b) for a, neighbours in zip(fingerprints, adjacency) for b in neighbours),
    )


def deduplicate_word_windows(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    doc_tokens = {doc: tuple(words(text)) for doc, text in texts.items()}
    starts = {
        doc: range(len(tokens) - window + 1) for doc, tokens in doc_tokens.items()
    }
    window_counts = Counter(
        doc_tokens[doc][i : i + window] for doc in doc_tokens for i in starts[doc]
    )
    deduplicated = {}
    for doc, tokens in doc_tokens.items():
        duplicate_starts = (
            i for i in starts[doc] if window_counts[tokens[i : i + window]] > 1
        )
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + window)
        }
        deduplicated[doc] = [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]
    return deduplicated


def cosine_groups(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, components[n], components[n] == n)
        for n in components
    ]


class KatzBackoffModel:
    """Textbook Katz backoff n-gram model, implemented with dictionaries."""

    def __init__(self, texts, order: int, k: int = 5):
        self.order = order
        self.k = k
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.frequency = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self.normalise = cache(self.normalise)

    def events(self, text) -> list[tuple]:
        tokens = (START,) * (self.order - 1) + tuple(lowercase_words(text)) + (END,)
        positions = range(self.order - 1, len(tokens))
        return [(tokens[i - self.order + 1 : i], tokens[i]) for i in positions]

    def discounted(self, context: tuple, r: int) -> float:
        n = {
            count: self.frequency[len(context), count]
            for count in (1, r, r + 1, self.k + 1)
        }
        if r > self.k or (self.k + 1) * n[self.k + 1] >= n[1]:
            return r
        correction = (self.k + 1) * n[self.k + 1] / n[1]
        discount = ((r + 1) * n[r + 1] / n[r] / r - correction) / (1 - correction)
        return r * discount if 0 < discount < 1 else r

    def normalise(self, context: tuple) -> tuple[int, float]:
        counts = self.after[context]
        leftover_mass = sum(
            count - self.discounted(context, count) for count in counts.values()
        )
        total = counts.total() + (leftover_mass == 0)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return total, (leftover_mass or 1) / total / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        if context and context not in self.after:
            return self.probability(context[1:], word)
        total, backoff_weight = self.normalise(context)
        if word in self.after[context]:
            return self.discounted(context, self.after[context][word]) / total
        return (
            backoff_weight * self.probability(context[1:], word)
            if context
            else backoff_weight
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def remove_repeated_bytes(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Remove duplicate byte windows, returning each text's removed spans and remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    starts = [range(len(text) - length + 1) for text in texts]
    window_counts = Counter(
        text[i : i + length] for text, offsets in zip(texts, starts) for i in offsets
    )
    results = []
    for text, offsets in zip(texts, starts):
        mask = bytearray(len(text))
        for i in (i for i in offsets if window_counts[text[i : i + length]] > 1):
            mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


def top_k_documents(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Score all (id, text) docs per (id, text) query; return its top k (item, rank, doc, score)."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").translate(_LOWER))
        )

    def tf_weight(count: int, length_norm: int) -> int:
        return 10**9 * count // (1000 * count + 8 * length_norm)

    doc_stats = [(doc, counts) for doc, text in docs if (counts := count_terms(text))]
    n_docs = len(doc_stats)
    total_terms = sum(counts.total() for _, counts in doc_stats)
    doc_freq = Counter(term for _, counts in doc_stats for term in counts)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1)))
        for t, f in doc_freq.items()
    }
    doc_stats = [
        (doc, counts, 10 + 90 * counts.total() * n_docs // total_terms)
        for doc, counts in doc_stats
    ]
    terms_by_item, results = defaultdict(set), []
    for item, text in queries:
        terms_by_item[item] |= count_terms(text).keys()
    for item, query_terms in terms_by_item.items():
        scores = [
            (
                sum(
                    idf[t] * tf_weight(tf[t], length_norm)
                    for t in query_terms & tf.keys()
                ),
                doc,
            )
            for doc, tf, length_norm in doc_stats
        ]
        scores.sort(key=lambda entry: (-entry[0], entry[1] is None, entry[1] or 0))
        results += [
            (item, rank, doc, score)
            for rank, (score, doc) in enumerate(scores[:k], 1)
            if score
        ]
    return results


def hard_negatives(
    rows: list[tuple], anchors, k: int = 5, window=(80, 100)
) -> list[tuple]:
    """Mine hard-negative triplets by scoring every (id, vector, label) row against each anchor."""
    valid_rows = {
        row_id: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for row_id, vector, label in rows
        if None not in (row_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in valid_rows.keys() & set(anchors):
        label, vector = valid_rows[anchor]
        scores = {
            row_id: sum(map(math.prod, zip(vector, other)))
            for row_id, (_, other) in valid_rows.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda row_id: (-scores[row_id], row_id)
        )
        for positive in [row_id for row_id in ranked if valid_rows[row_id][0] == label][
            :k
        ]:
            low, high = (percent * scores[positive] for percent in window)
            negatives = [
                r
                for r in ranked
                if valid_rows[r][0] != label and low <= 100 * scores[r] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[:k], 1)
            ]
    return sorted(triplets)


def common_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for word in a:
        prev_row = row.copy()
        for j, other in enumerate(b):
            row[j + 1] = (
                prev_row[j] + 1 if word == other else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def remove_boilerplate(pages: list[tuple], ratio: float, min_pages: int) -> list[str]:
    """Return the text of each (host, text) page with its host's boilerplate lines removed."""
    page_counts = Counter(host for host, _ in pages)
    lines_per_page = [
        {(host, line.strip(" \t\r")) for line in text.split("\n")}
        for host, text in pages
    ]
    line_counts = Counter(line for page_lines in lines_per_page for line in page_lines)

    def should_keep(host, stripped: str) -> bool:
        return (
            not stripped
            or line_counts[host, stripped] < min_pages
            or line_counts[host, stripped] / page_counts[host] <= ratio
        )

    return [
        "\n".join(
            line for line in text.split("\n") if should_keep(host, line.strip(" \t\r"))
        )
        for host, text in pages
    ]


def assign_ring_shards(
    keys: list[str], num_shards: int, num_vnodes: int, ring_size: int, room: int
) -> dict[str, int]:
    """Assign each key to the next shard on the hash ring with capacity for all its rows."""
    shards_by_position = defaultdict(list)
    for shard in range(num_shards):
        for vnode in range(num_vnodes):
            shards_by_position[
                xxh64_intdigest(f"{shard}/{vnode}".encode()) % ring_size
            ].append(shard)
    positions = {key: xxh64_intdigest(key.encode(), 42) % ring_size for key in keys}
    row_counts = Counter(map(positions.get, keys))
    shard_loads = Counter()
    assignments = {}
    for start in sorted(row_counts, key=lambda start: (-row_counts[start], start)):
        candidates = (
            shard
            for step in range(ring_size)
            for shard in shards_by_position[(start + step) % ring_size]
        )
        assignments[start] = next(
            shard
            for shard in candidates
            if shard_loads[shard] + row_counts[start] <= room
        )
        shard_loads[assignments[start]] += row_counts[start]
    return {key: assignments[positions[key]] for key in keys}
