"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the sum over all its segmentations,
which the forward algorithm computes without enumerating them. Piece probabilities are trained by expectation
maximisation (EM) over the same segmentations (Kudo, 2018). The vocabulary itself is never modified.

Texts are lowercased and each word is prefixed with a space. Words longer than ``MAX_WORD_BYTES`` are split to keep
every sum within double-precision range.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, create_local_df
from rankmeans.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    offsets_to_parent_indices,
    expand_ranges,
    get_run_offsets,
)
from rankmeans.llm.rows import with_struct_fields
from rankmeans.llm.texts import (
    ByteSequences,
    WordSequences,
    to_binary_array,
    by_slices,
    iter_row_slices,
)

UNDETERMINED = "und"
MAX_WORD_BYTES = 60
# Bounds the model size, since every task holds one probability per language and piece.
MAX_LANGUAGES = 256

_MIN_PROBABILITY = 1e-9
# Per-byte scale factor that centres the range of lattice sums on 1 to avoid underflow.
_PROBABILITY_SCALE = _MIN_PROBABILITY**-0.5
_TEXT_BYTES_PER_SLICE = 1 << 22
_LATTICE_CELLS = 1 << 19


class PieceTrie:
    """Trie of vocabulary pieces plus all single bytes, with piece ids assigned in byte order."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        node_ids = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])

    @classmethod
    def from_ranks(cls, path: str | Path) -> PieceTrie:
        """Load a vocabulary file with one Base64-encoded piece and its rank per line."""
        return cls(
            b64decode(line.partition(b" ")[0])
            for line in Path(path).read_bytes().splitlines()
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length from 1 up, yield the start offsets and piece ids of matches that fit in ``remaining_bytes``."""
        node_ids = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            node_ids = (
                self._edges.get_indexer(node_ids * 256 + data.take(starts + length)) + 1
            )
            length += 1
            piece_ids = self._piece_at.take(node_ids)
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts.take(matched), piece_ids.take(matched)
            active = np.flatnonzero(
                (node_ids > 0) & (remaining_bytes.take(starts) > length)
            )
            starts = starts.take(active)
            node_ids = node_ids.take(active)


class Lattice:
    """Segmentation lattice for a batch of words. Each word has a node before every byte and one after the last."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        word_bytes = ByteSequences(words)
        self._n_bytes = np.diff(word_bytes.offsets) + 1
        offsets = lengths_to_offsets(self._n_bytes + 1)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word = offsets_to_parent_indices(offsets)
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[expand_ranges(self._first + 1, self._n_bytes - 1)] = word_bytes.data
        positions = expand_ranges(0, self._n_bytes + 1).astype(np.uint8)
        remaining_bytes = self._n_bytes[self._word] - positions
        starts = np.argsort(positions, kind="stable")

        # Each layer holds pieces with the same length and position within their word, so its target nodes are unique.
        layers = []
        for length, (match_starts, piece_ids) in enumerate(
            trie.matches(data, starts[remaining_bytes[starts] > 0], remaining_bytes), 1
        ):
            for low, high in pairwise(
                get_run_offsets(mark_run_starts(positions.take(match_starts)))
            ):
                layers.append(
                    (
                        positions[match_starts[low]],
                        length,
                        match_starts[low:high],
                        piece_ids[low:high],
                    )
                )
        layers.sort(key=lambda layer: layer[:2])
        self._layers = [
            (starts, starts + length, piece_ids)
            for _, length, starts, piece_ids in layers
        ]

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each column of scaled piece weights."""
        return np.log(self._forward(weights)[self._last]) - self._n_bytes[
            :, None
        ] * np.log(_PROBABILITY_SCALE)

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, using forward-backward with one weight vector."""
        forward = self._forward(weights)
        backward = np.zeros_like(forward)
        expected_counts = np.zeros_like(weights)
        backward[self._last] = word_counts / forward[self._last]
        for starts, ends, piece_ids in reversed(self._layers):
            suffix_scores = weights[piece_ids] * backward[ends]
            backward[starts] += suffix_scores
            np.add.at(expected_counts, piece_ids, forward[starts] * suffix_scores)
        return expected_counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._word), *weights.shape[1:]))
        forward[self._first] = 1
        for starts, ends, piece_ids in self._layers:
            forward[ends] = forward.take(ends, axis=0) + forward.take(
                starts, axis=0
            ) * weights.take(piece_ids, axis=0)
        return forward


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models: ``languages`` in code point order, their ``priors``, and a piece-by-language ``probabilities`` matrix."""

    trie: PieceTrie
    languages: tuple[str, ...]
    priors: np.ndarray
    probabilities: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the probabilities scaled by piece length for use in a :class:`Lattice`."""
        return (
            self.probabilities
            * _PROBABILITY_SCALE
            ** np.minimum(self.trie.lengths, MAX_WORD_BYTES + 1)[:, None]
        )


def fit_language_models(
    docs: DataFrame,
    trie: PieceTrie,
    documents_per_language: int = 2_000,
    passes: int = 3,
    smoothing: float = 0.01,
) -> LanguageModels:
    """Fit the models on ``text`` and ``lang``, hash-sampling up to about ``documents_per_language`` documents each.

    Rows with a null language or no letters are ignored. ``smoothing`` is the fraction of probability mass distributed
    uniformly over all pieces.
    """
    valid_docs = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = sorted(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    n_documents = np.array([n for _, n in lang_counts], float)
    n_pieces = len(trie.lengths)
    uniform = np.full((n_pieces, len(lang_counts)), 1 / n_pieces)
    models = LanguageModels(
        trie,
        tuple(lang for lang, _ in lang_counts),
        n_documents / max(1, n_documents.sum()),
        uniform,
    )

    rows = ((lang_id, lang, n) for lang_id, (lang, n) in enumerate(lang_counts))
    lang_lookup = create_local_df(
        docs.sparkSession, rows, "no int, lang string, n long"
    )
    sample = valid_docs.join(F.broadcast(lang_lookup), "lang").where(
        F.pmod(F.xxhash64("text"), "n") < documents_per_language
    )
    word_counts = sample.select("no", "text").mapInArrow(
        _count_words, "no int, word binary, copies bigint"
    )
    word_counts = checkpoint(
        word_counts.groupBy("no", "word")
        .agg(F.sum("copies").alias("copies"))
        .sortWithinPartitions("no")
    )
    for _ in range(passes):
        partial_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, trie, models.weights()),
            "no int, piece bigint, uses double",
        )
        totals = partial_counts.groupBy("no", "piece").sum("uses").toArrow()
        expected_counts = np.zeros_like(uniform)
        expected_counts[totals["piece"], totals["no"]] = totals["sum(uses)"]
        probabilities = (1 - smoothing) * expected_counts / np.maximum(
            1, expected_counts.sum(axis=0)
        ) + smoothing * uniform
        # Cast to float32 to drop the low-order bits, which depend on the order of the parallel summation.
        models = replace(
            models,
            probabilities=np.maximum(probabilities, _MIN_PROBABILITY).astype(
                np.float32
            ),
        )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if no languages were
    trained. Ties resolve to the first language. Only ``text`` is read, so duplicate rows get the same prediction. Empty
    input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    predict = partial(
        _predict_languages,
        models.trie,
        models.weights(),
        models.languages,
        models.priors,
    )
    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return with_struct_fields(
        docs,
        by_slices(
            predict,
            "lang_pred string, score double",
            valid_text,
            size=_TEXT_BYTES_PER_SLICE,
        ),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, split at ``MAX_WORD_BYTES``, and the index of each word's source text."""
    words = WordSequences(pc.utf8_lower(texts))
    word_bytes = ByteSequences(words.to_arrow())
    n_parts = -(-np.diff(word_bytes.offsets) // MAX_WORD_BYTES)
    starts = (
        np.repeat(word_bytes.offsets[:-1], n_parts)
        + expand_ranges(0, n_parts) * MAX_WORD_BYTES
    )
    return to_binary_array(
        word_bytes.data, np.append(starts, len(word_bytes.data))
    ), np.repeat(offsets_to_parent_indices(words.offsets), n_parts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], _TEXT_BYTES_PER_SLICE)
    ):
        words, text_indices = _extract_words(batch_slice["text"])
        table = pa.table(
            {
                "no": batch_slice["no"].take(text_indices),
                "word": words.cast(pa.binary()),
            }
        )
        word_counts = table.group_by(["no", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from word_counts.rename_columns({"count_all": "copies"}).to_batches()


def _compute_expected_counts(
    trie: PieceTrie, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(weights)
    for batch in batches:
        lang_ids = batch["no"].to_numpy()
        for start, end in pairwise(get_run_offsets(mark_run_starts(lang_ids))):
            lattice = Lattice(trie, batch["word"][start:end])
            expected_counts[:, lang_ids[start]] += lattice.expected_uses(
                weights[:, lang_ids[start]], batch["copies"][start:end].to_numpy()
            )
    piece_ids, lang_ids = np.nonzero(expected_counts)
    yield pa.record_batch(
        {
            "no": lang_ids.astype(np.int32),
            "piece": piece_ids.copy(),
            "uses": expected_counts[piece_ids, lang_ids],
        }
    )


def _predict_languages(
    trie: PieceTrie,
    weights: np.ndarray,
    languages: tuple[str, ...],
    priors: np.ndarray,
    texts: pa.Array,
) -> dict:
    words, text_indices = _extract_words(texts)
    if not languages or not len(words):
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    encoded = words.dictionary_encode()
    word_batches = (
        encoded.dictionary[rows]
        for rows in iter_row_slices(
            encoded.dictionary, _LATTICE_CELLS // len(languages)
        )
    )
    word_log_probs = np.concatenate(
        [
            Lattice(trie, batch).log_probabilities(weights).astype(np.float32)
            for batch in word_batches
        ]
    )
    word_ids = encoded.indices.to_numpy()
    text_log_probs = np.column_stack(
        [
            np.bincount(text_indices, log_probs.take(word_ids), len(texts))
            for log_probs in word_log_probs.T
        ]
    ) + np.log(priors)

    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    posterior = 1 / np.exp(
        text_log_probs - text_log_probs.max(axis=1, keepdims=True)
    ).sum(axis=1)
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(is_valid, text_log_probs.argmax(axis=1), len(languages))
    )
    return {"lang_pred": predictions, "score": np.where(is_valid, posterior, 0.0)}
