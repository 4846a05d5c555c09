"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def positions_to_spans(positions):
    starts, ends = (
        sorted(pos for pos in positions if pos + offset not in positions)
        for offset in (-1, 1)
    )
    return [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated = covered_positions(
        [
            start
            for start, trigram in enumerate(ngrams(tokens, 3))
            if counts[trigram] > 1
        ],
        3,
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def repeated_words(texts, width):
    """For each text, return the word positions covered by an n-gram that occurs more than once in the corpus."""
    doc_ngrams = [ngrams(words(text), width) for text in texts]
    counts = Counter(ngram for doc in doc_ngrams for ngram in doc)
    return [
        covered_positions(
            [start for start, ngram in enumerate(doc) if counts[ngram] > 1], width
        )
        for doc in doc_ngrams
    ]


def repeated_bytes(texts, width):
    """For each text, in input order, return the byte positions covered by a previously seen window."""
    seen, positions_per_text = set(), []
    for text in texts:
        data = (text or "").encode()
        positions = set()
        covered_end = 0
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                positions.update(
                    range(max(start, covered_end), covered_end := start + width)
                )
            seen.add(window)
        positions_per_text.append(positions)
    return positions_per_text


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    return frozenset(ngrams(tokens, min(width, len(tokens))) if tokens else ())


def jaccard_pairs(shingle_sets, threshold):
    """Return ``(id, greater id, intersection size, union size)`` for pairs that meet the Jaccard threshold."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidates = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    )
    return [
        edge for edge in candidates if Fraction(*edge[2:]) >= Fraction(str(threshold))
    ]


def cosine_pairs(rows, threshold):
    """Return the id pairs among ``(id, vector, label)`` rows that share a label and meet the cosine threshold."""
    groups = defaultdict(list)
    for vec_id, vector, label in rows:
        vector = np.array(vector or [], float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            vector /= np.abs(vector).max()
            groups[label, len(vector)].append((vec_id, vector / np.linalg.norm(vector)))
    edges = []
    for members in groups.values():
        ids, matrix = map(np.array, zip(*members))
        edges += map(
            tuple, ids[np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))].tolist()
        )
    return edges


def components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    component = {node: {node} for node in ids}
    for a, b, *_ in edges:
        if component[a] is not component[b]:
            component.update(
                dict.fromkeys(merged := component[a] | component[b], merged)
            )
    return {node: min(component[node]) for node in ids}


def vector_components(rows, threshold=0.98):
    """Return ``(id, degree, component id, kept)`` for each ``(id, vector, label)`` row."""
    edges = cosine_pairs(rows, threshold)
    degrees = Counter(node for edge in edges for node in edge)
    roots = components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]
