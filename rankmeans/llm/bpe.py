"""Vectorised byte-pair encoding (BPE), using an inverted index from each symbol pair to its positions.

The distinct words of a batch are stored in a single linked list of symbols. Merges are applied in ascending rank order,
each at all of its positions in one step, and only the position lists of adjacent pairs are updated. This is equivalent
to repeatedly merging the highest-priority pair within each word.

The output matches the ``tokenizers`` library without added special tokens. The library is not used for merging, only
to normalise and split words on the slow path, so that its Unicode tables apply.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankmeans.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    get_run_offsets,
)
from rankmeans.llm.rows import with_struct_fields
from rankmeans.llm.texts import (
    ByteSequences,
    WordSequences,
    to_binary_array,
    by_slices,
    release_memory,
    iter_row_slices,
)

# Larger batches contain more duplicate words and amortise each merge over more words.
_TEXT_BYTES_PER_SLICE = 6 << 20
_SLOW_PATH_BYTES_PER_SLICE = 1 << 16
_PAIRS_PER_SLICE = 1 << 16
_NO_SYMBOL = -1
_END_OF_CYRILLIC = 0x530
_COMMON_PUNCTUATION = '!"#$%&)*,.:;?'


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules indexed by rank: the ``left`` and ``right`` input symbols and the output symbol, ``makes``."""

    left: np.ndarray
    right: np.ndarray
    makes: np.ndarray


class PairIndex:
    """Symbol sequences with an inverted index from each applicable merge to the positions of its pair."""

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._merges, self._offsets = merges, offsets
        self._ranks = pd.Index(_pack_pair_keys(merges.left, merges.right))
        # The last slot is a sentinel that both ends of every sequence link to.
        self._symbols = np.concatenate((symbols, [_NO_SYMBOL]), dtype=np.int32)
        self._after = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = self._after[-1] = -1
        self._positions: dict[int, bytes] = {}
        self._active: list[int] = []
        positions = np.arange(len(symbols), dtype=np.int32)
        chunks = np.array_split(positions, len(positions) // _PAIRS_PER_SLICE + 1)
        self._list(
            positions,
            np.concatenate(
                [self._ranks_at(chunk).astype(np.int32) for chunk in chunks]
            ),
        )

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all applicable merges and return the remaining symbols and their sequence offsets."""
        while self._active:
            self._merge(heappop(self._active))
        remaining = np.flatnonzero(self._symbols != _NO_SYMBOL)
        return self._symbols[remaining], remaining.searchsorted(self._offsets)

    def _ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks.get_indexer(
            _pack_pair_keys(
                self._symbols[positions], self._symbols[self._after[positions]]
            )
        )

    def _list(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index pair start positions by merge rank. They are stored as bytes because most lists are very short."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        bounds = get_run_offsets(mark_run_starts(ranks) & (ranks >= 0))
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._positions:
                heappush(self._active, rank)
            self._positions[rank] = (
                self._positions.get(rank, b"") + positions[start:end].tobytes()
            )

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        left_pos = np.frombuffer(self._positions.pop(rank), np.int32)
        # Drop stale positions, where an earlier merge consumed one of the pair's symbols.
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            left_pos.sort()
            run_offsets = get_run_offsets(
                np.append(True, left_pos[1:] != next_pos[left_pos[:-1]])
            )
            left_pos = left_pos[expand_ranges(0, np.diff(run_offsets)) % 2 == 0]

        right_pos = next_pos[left_pos]
        merged_symbol = self._merges.makes[rank]
        symbols[left_pos], symbols[right_pos] = merged_symbol, _NO_SYMBOL
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        predecessors = prev_pos[left_pos]
        changed_pos = np.concatenate(
            (predecessors[symbols[predecessors] != merged_symbol], left_pos)
        )
        self._list(changed_pos, self._ranks_at(changed_pos))


class PreTokenizer:
    """Normalise words and split them into pre-tokens according to a tokenizer config. Merges never span pre-tokens.

    Most words are plain letters with optional trailing punctuation, and take a vectorised Arrow fast path. The rest
    fall back to the ``tokenizers`` library, which is also probed up front to find the characters that are safe for the
    fast path. Special tokens are marked with a leading space, which no other pre-token has.
    """

    def __init__(self, config: dict) -> None:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._settings = json.dumps(config | empty_model)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        split_word = self._by_library()
        if split_word("a b") != [b"a", b"b"]:
            raise ValueError("the tokenizer does not drop white space")
        chars = sorted(
            {*map(chr, range(0x21, _END_OF_CYRILLIC))}
            - {token[0] for token in special_tokens}
        )
        letters, punctuation = " ", " "
        for char, lower in zip(chars, pc.utf8_lower(pa.array(chars)).to_pylist()):
            pretokens = split_word(f"b{char}{char}b")
            if pretokens == [f"b{lower}{lower}b".encode()]:
                letters += re.escape(char)
            elif char in _COMMON_PUNCTUATION and pretokens == [
                b"b",
                2 * char.encode(),
                b"b",
            ]:
                punctuation += re.escape(char)
        self._plain = f"^[{letters}]+[{punctuation}]*$"

    def split(self, words: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each word as bytes. Some pre-tokens may be empty."""
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), self._plain
        ).to_numpy(zero_copy_only=False)
        plain = pc.utf8_lower(words.filter(is_plain).view(pa.large_string()))
        raw = ByteSequences(plain)
        stem_lengths = pc.binary_length(
            pc.ascii_rtrim(plain, _COMMON_PUNCTUATION)
        ).to_numpy()
        pretokens = to_binary_array(
            raw.data,
            np.sort(np.concatenate((raw.offsets, raw.offsets[:-1] + stem_lengths))),
        )
        fast_splits = pa.ListArray.from_arrays(np.arange(len(plain) + 1) * 2, pretokens)

        split_word = self._by_library()
        slow_words = words.filter(~is_plain)
        slow_splits = (
            pa.array(
                [
                    split_word(word.decode(errors="replace"))
                    for word in slow_words[rows].to_pylist()
                ],
                fast_splits.type,
            )
            for rows in iter_row_slices(slow_words, _SLOW_PATH_BYTES_PER_SLICE)
        )
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([fast_splits, *slow_splits]).take(indices)

    def _by_library(self) -> Callable[[str], list[bytes]]:
        tokenizer = Tokenizer.from_str(self._settings)
        byte_map = str.maketrans(dict(zip(_build_byte_alphabet(), range(256))))
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        def split_word(word: str) -> list[bytes]:
            pretokens = []
            for i, part in enumerate(self._specials.split(word)):
                if i % 2:
                    pretokens.append(f" {part}".encode())
                else:
                    pretokens += [
                        token.translate(byte_map).encode("latin-1")
                        for token, _ in pre_tokenize(normalise(part))
                    ]
            return pretokens

        return split_word


class WordBpeTokenizer:
    """A byte-level BPE tokenizer, loaded from ``tokenizer.json``, that uses an end-of-word suffix and drops whitespace."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model.get("merges", [])
        ]
        merge_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "normalized")
        ]
        # Merging in ascending rank order is only correct if each merge creates a new symbol from earlier ones.
        is_ordered = (np.diff(merge_ids[:, 2]) > 0).all() and (
            merge_ids[:, :2] < merge_ids[:, 2:]
        ).all()
        if (
            not suffix
            or config["decoder"]
            or any(unsupported_options)
            or not is_ordered
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer with word ends"
            )

        self._splitter = PreTokenizer(config)
        self._merges = MergeTable(*merge_ids.T)
        self._inner, self._final = (
            [vocab[char + ending] for char in _build_byte_alphabet()]
            for ending in ("", suffix)
        )
        self._special_pieces = pa.array(
            [f" {token['content']}" for token in added_tokens], pa.large_binary()
        )
        self._special_ids = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )
        id_to_token = {i: token for token, i in vocab.items()} | {
            token["id"]: token["content"] for token in added_tokens
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Words are deduplicated before splitting, and pre-tokens before merging."""
        word_dict, offsets = _dictionary_encode_words(texts)
        pretokens = self._splitter.split(word_dict.dictionary)
        pretoken_dict = pretokens.values.dictionary_encode()
        release_memory()
        ids_by_word = _gather_and_concat(
            self._encode_pieces(pretoken_dict.dictionary),
            pretoken_dict.indices,
            pretokens.offsets,
        )
        return _gather_and_concat(ids_by_word, word_dict.indices, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        unknown_pos = np.flatnonzero(tokens.is_null())
        known_tokens = pa.ListArray.from_arrays(
            offsets - unknown_pos.searchsorted(offsets), tokens.drop_null()
        )
        return pc.binary_join(known_tokens, " ")

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        raw = ByteSequences(pretokens)
        symbols = np.array(self._inner, np.int32)[raw.data]
        last_pos = raw.offsets[1:][np.diff(raw.offsets) > 0] - 1
        symbols[last_pos] = np.take(self._final, raw.data[last_pos])
        ids, offsets = PairIndex(self._merges, symbols, raw.offsets).merge_all()
        special_ids = self._special_ids.take(
            pc.index_in(pretokens, self._special_pieces)
        )
        return pc.coalesce(special_ids, pa.ListArray.from_arrays(offsets, ids))


def encode(text: Column, tokenizer: WordBpeTokenizer) -> Column:
    """Encode a text column as token ids. Null or empty text yields no ids, and special tokens map to their own ids."""

    def kernel(texts: pa.Array) -> dict:
        return {"ids": tokenizer.encode(texts)}

    return by_slices(kernel, "ids array<int>", text, size=_TEXT_BYTES_PER_SLICE)["ids"]


def decode(ids: Column, tokenizer: WordBpeTokenizer) -> Column:
    """Decode a column of id arrays to space-separated tokens. A null or empty array yields an empty string."""
    return by_slices(
        lambda id_lists: {"text": tokenizer.decode(id_lists)}, "text string", ids
    )["text"]


def encode_and_decode(docs: DataFrame, tokenizer: WordBpeTokenizer) -> DataFrame:
    """Add ``token_ids`` (see :func:`encode`) and ``decoded`` (see :func:`decode`) columns in a single pass.

    Only ``text`` is read, so duplicate rows get identical results. Empty input yields no rows. Other columns pass
    through unchanged, unless an output column has the same name.
    """

    def kernel(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    ddl = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs, by_slices(kernel, ddl, F.col("text"), size=_TEXT_BYTES_PER_SLICE)
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text offsets. Splits in slices, as it needs many times the text's memory."""
    chunks, counts = [], []
    for rows in list(iter_row_slices(texts)) or [slice(0)]:
        words = WordSequences(texts[rows])
        chunks.append(words.to_arrow())
        counts.append(np.diff(words.offsets))
    return pa.concat_arrays(chunks).dictionary_encode(), lengths_to_offsets(
        np.concatenate(counts)
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate those between consecutive ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
