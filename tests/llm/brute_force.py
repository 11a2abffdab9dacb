"""Brute-force reference implementations of the corpus operators."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def ngrams(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]


def component_min_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = {row: {row} for row in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        min((ids[n] for n in components[row] if ids[n] is not None), default=None)
        for row in components
    ]


def unigram_scores(train_texts: list[str], texts: list[str]) -> list[tuple]:
    """Return the token count, in-vocabulary token count and smoothed log10 probability of each text."""
    counts = Counter(
        token for text in train_texts for token in [*split(lowercase_ascii(text)), None]
    )
    total_mass = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_text = [
        [counts[token] for token in [*split(lowercase_ascii(text)), None]]
        for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.1) / total_mass) for c in freqs),
        )
        for freqs in freqs_by_text
    ]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", m)
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 20
        ),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def contamination(texts: list[str], items: list[tuple], size: int = 13) -> list[tuple]:
    """Return the word count, matched word count and matching benchmark item IDs of each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for ngram in ngrams(words, min(size, len(words) or 1)):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(plain_words, texts):
        matches = [
            (i, ngram)
            for n in sizes
            for i, ngram in enumerate(ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + n for start, ngram in matches for n in range(len(ngram))
        }
        results.append(
            (
                len(words),
                len(hit_positions),
                {
                    item_id
                    for _, ngram in matches
                    for item_id in item_ids_by_ngram[ngram]
                },
            )
        )
    return results


def remove_repeated_passages(texts: list[str], size: int = 35) -> list[tuple]:
    """Remove repeated n-grams and return each text's word count, removed word count and remaining text."""
    counts = Counter(ngram for text in texts for ngram in ngrams(split(text), size))
    results = []
    for words in map(split, texts):
        is_removed = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams(words, size)):
            if counts[ngram] > 1:
                is_removed[start : start + size] = True
        results.append(
            (
                len(words),
                int(is_removed.sum()),
                " ".join(itertools.compress(words, ~is_removed)),
            )
        )
    return results


def near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Group documents by Jaccard similarity and return each row's ID, shingle count, component ID and keep flag."""
    doc_words = [split(lowercase_ascii(text)) for _, text in rows]
    shingles = [
        set(map(" ".join, ngrams(words, min(5, len(words) or 1))))
        for words in doc_words
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingles), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= 75 * len(left | right)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(s), min_id, doc_id == min_id)
        for doc_id, s, min_id in zip(ids, shingles, component_min_ids(ids, edges))
    ]


def near_vectors(rows: list[tuple], min_cosine: float = 0.95) -> list[tuple]:
    """Group vectors by cosine similarity and return each row's ID, edge count, component ID and keep flag."""
    rows_by_dim, edges = defaultdict(list), []
    for row, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            rows_by_dim[len(vector)].append(row)
    for indices in rows_by_dim.values():
        normalized = np.array(
            [np.divide(rows[row][1], math.hypot(*rows[row][1])) for row in indices]
        )
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(normalized @ normalized.T >= min_cosine, 1))
        ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = Counter(itertools.chain(*edges))
    return [
        (ids[n], degrees[n], min_id, ids[n] == min_id)
        for n, min_id in enumerate(component_min_ids(ids, edges))
    ]
