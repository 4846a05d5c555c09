"""Set similarity join within one tile, using signature trees and dual-tree traversal."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

SIGNATURE_BITS = 1 << 16

SimilarPair = tuple[int, int, int, int]


@dataclass(slots=True)
class SignatureNode:
    """Summary of a subtree's sets. ``member`` is a representative, and ``connected`` means they are in one component.

    Only tokens that occur in at least two sets of the tile are assigned a bit. ``shareable`` is the maximum number of
    such tokens in any set, and ``folded`` is the maximum number of bit collisions within any set.
    """

    bitmap: int
    min_size: int
    max_size: int
    shareable: int
    folded: int
    member: int
    children: tuple[SignatureNode, ...] = ()
    connected: bool = True
    n_sets: int = 1


class TileJoin:
    """Finds ``(set, set, intersection size, union size)`` for pairs with Jaccard similarity of at least ``threshold``.

    Unless ``every_link`` is set, pairs that are already in the same connected component are skipped.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        threshold: Fraction,
        every_link: bool,
        signature_bits: int = SIGNATURE_BITS,
    ) -> None:
        self.n_visits = 0
        self._sets, self._every_link = sets, every_link
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._parents = list(range(len(sets)))
        self._links: list[SimilarPair] = []

        _, token_idx, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        token_to_bit = np.where(
            counts > 1, (np.cumsum(counts > 1) - 1) % signature_bits, -1
        )
        bits_per_set = np.split(
            token_to_bit[token_idx],
            np.cumsum([len(tokens) for tokens in sets[:-1]], dtype=int),
        )
        self._leaves = [
            _build_leaf(set_idx, bits)
            for set_idx, bits in enumerate(bits_per_set)
            if len(bits)
        ]

    def within(self) -> list[SimilarPair]:
        """Return the similar pairs among all sets (a self-join)."""
        if self._leaves:
            self._walk_inside(_build_tree(self._leaves))
        return self._links

    def across(self, n_left: int) -> list[SimilarPair]:
        """Return the similar pairs between the first ``n_left`` sets and the remaining sets."""
        left_leaves = [leaf for leaf in self._leaves if leaf.member < n_left]
        if 0 < len(left_leaves) < len(self._leaves):
            self._walk(
                _build_tree(left_leaves), _build_tree(self._leaves[len(left_leaves) :])
            )
        return self._links

    def _walk_inside(self, node: SignatureNode) -> None:
        if node.children:
            for child in node.children:
                self._walk_inside(child)
            self._walk(*node.children)
            self._note_connection(node)

    def _walk(self, a: SignatureNode, b: SignatureNode) -> None:
        self.n_visits += 1
        if (
            a.max_size * self._whole < b.min_size * self._part
            or b.max_size * self._whole < a.min_size * self._part
        ):
            return
        min_overlap = -(
            -(a.min_size + b.min_size) * self._part // (self._part + self._whole)
        )
        if min(a.shareable, b.shareable) < min_overlap or self._connected(a, b):
            return
        overlap_upper_bound = (a.bitmap & b.bitmap).bit_count() + min(
            a.folded, b.folded
        )
        if overlap_upper_bound < min_overlap:
            return
        if a.n_sets < b.n_sets:
            a, b = b, a
        if a.children:
            for child in a.children:
                self._walk(child, b)
            self._note_connection(a)
        elif (
            n_shared := _intersection_size(self._sets[a.member], self._sets[b.member])
        ) >= min_overlap:
            self._links.append(
                (a.member, b.member, n_shared, a.min_size + b.min_size - n_shared)
            )
            if not self._every_link:
                self._parents[self._root(a.member)] = self._root(b.member)

    def _note_connection(self, node: SignatureNode) -> None:
        node.connected = node.connected or self._connected(*node.children)

    def _connected(self, a: SignatureNode, b: SignatureNode) -> bool:
        return (
            a.connected and b.connected and self._root(a.member) == self._root(b.member)
        )

    def _root(self, set_idx: int) -> int:
        parents = self._parents
        while parents[set_idx] != set_idx:
            parents[set_idx] = set_idx = parents[parents[set_idx]]
        return set_idx


def _build_leaf(set_idx: int, bits: np.ndarray) -> SignatureNode:
    shared_bits = bits[bits >= 0]
    bitmap = int.from_bytes(
        np.packbits(np.bincount(shared_bits) > 0, bitorder="little"), "little"
    )
    return SignatureNode(
        bitmap,
        len(bits),
        len(bits),
        len(shared_bits),
        len(shared_bits) - bitmap.bit_count(),
        set_idx,
    )


def _build_tree(leaves: Iterable[SignatureNode]) -> SignatureNode:
    """Build a binary tree bottom-up. Sorting by highest bit and unshared token count keeps similar sets adjacent."""
    level = sorted(
        leaves,
        key=lambda leaf: (
            leaf.bitmap.bit_length(),
            leaf.min_size - leaf.shareable,
            leaf.min_size,
        ),
    )
    while len(level) > 1:
        level = [
            *map(_merge_nodes, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def _merge_nodes(a: SignatureNode, b: SignatureNode) -> SignatureNode:
    return SignatureNode(
        bitmap=a.bitmap | b.bitmap,
        min_size=min(a.min_size, b.min_size),
        max_size=max(a.max_size, b.max_size),
        shareable=max(a.shareable, b.shareable),
        folded=max(a.folded, b.folded),
        member=a.member,
        children=(a, b),
        connected=False,
        n_sets=a.n_sets + b.n_sets,
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    merged = np.sort(np.concatenate((a, b)))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
