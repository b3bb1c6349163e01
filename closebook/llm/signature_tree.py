"""Set similarity join using a dual-tree traversal of signature trees.

Each node stores the bitwise OR of its members' token bitmaps and the range of their sizes. These give an upper
bound on the overlap between members of two nodes, and the traversal prunes node pairs whose bound is too low.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BITS_PER_TOKEN = 32


class TokenSet(NamedTuple):
    """A set of `size` tokens. `tokens` may omit those that are unique to this set."""

    name: int
    size: int
    tokens: np.ndarray


class SimilarPair(NamedTuple):
    """A pair of similar sets, with the smaller set ID first."""

    a: int
    b: int
    overlap: int
    union: int


@dataclass
class Node:
    """A tree node whose members have at least `smallest` tokens and at most `largest` potentially shared tokens.

    `hidden` is the maximum number of tokens that any one member loses to collisions within its own bitmap.
    """

    bitmap: int
    hidden: int
    smallest: int
    largest: int
    first: TokenSet
    members: int = 1
    children: tuple["Node", ...] = ()
    connected: bool = True


def overlap_upper_bound(a: Node, b: Node) -> int:
    """Return an upper bound on the number of tokens shared by any member of `a` and any member of `b`."""
    return min(
        (a.bitmap & b.bitmap).bit_count() + min(a.hidden, b.hidden),
        a.largest,
        b.largest,
    )


class SignatureJoin:
    """Finds pairs in `token_sets` with a Jaccard similarity of at least `threshold_percent`.

    With `spanning`, it also skips nodes whose members are all connected already. The resulting pairs form the same
    connected components as the full set of pairs, and a cluster of near-duplicates is processed in linear time.
    """

    def __init__(
        self, token_sets: Sequence[TokenSet], threshold_percent: int, spanning: bool
    ):
        self._width = max(
            _BITS_PER_TOKEN
            * sum(len(member.tokens) for member in token_sets)
            // len(token_sets),
            64,
        )
        self._percent = threshold_percent
        self._spanning = spanning
        self._parent = {member.name: member.name for member in token_sets}

    def root(self, set_id: int) -> int:
        """Return the union-find root of `set_id`: the smallest ID connected to it by the pairs found so far."""
        while (parent := self._parent[set_id]) != set_id:
            self._parent[set_id] = self._parent[parent]
            set_id = parent
        return set_id

    def tree(self, token_sets: Sequence[TokenSet]) -> Node:
        """Build a balanced tree over some of the join's sets, placing likely matches next to each other."""
        ordered = sorted(
            token_sets,
            key=lambda member: (
                member.size.bit_length(),
                member.tokens.min(),
                member.size,
            ),
        )
        level = [self._leaf(member) for member in ordered]
        while len(level) > 1:
            level = [
                *map(self._branch, level[::2], level[1::2]),
                *level[len(level) // 2 * 2 :],
            ]
        return level[0]

    def within(self, node: Node) -> Iterator[SimilarPair]:
        """Yield similar pairs among the members of one tree."""
        if node.children:
            left, right = node.children
            yield from self.within(left)
            yield from self.within(right)
            yield from self.between(left, right)
            node.connected = self._connected(left, right)

    def between(self, left: Node, right: Node) -> Iterator[SimilarPair]:
        """Yield similar pairs with one member from each tree."""
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if self._spanning and self._connected(a, b):
                continue
            overlap = overlap_upper_bound(a, b)
            if 100 * overlap < self._percent * (
                max(a.smallest, overlap) + max(b.smallest, overlap) - overlap
            ):
                continue
            if a.members < b.members:
                a, b = b, a
            if a.children:
                stack += [(child, b) for child in a.children]
            elif pair := self._verified(a.first, b.first):
                min_root, max_root = sorted((self.root(pair.a), self.root(pair.b)))
                self._parent[max_root] = min_root
                yield pair

    def _leaf(self, member: TokenSet) -> Node:
        bits = np.zeros(self._width, bool)
        bits[member.tokens % self._width] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes(), "little")
        return Node(
            bitmap,
            len(member.tokens) - bitmap.bit_count(),
            member.size,
            len(member.tokens),
            member,
        )

    def _branch(self, a: Node, b: Node) -> Node:
        return Node(
            bitmap=a.bitmap | b.bitmap,
            hidden=max(a.hidden, b.hidden),
            smallest=min(a.smallest, b.smallest),
            largest=max(a.largest, b.largest),
            first=a.first,
            members=a.members + b.members,
            children=(a, b),
            connected=self._connected(a, b),
        )

    def _connected(self, a: Node, b: Node) -> bool:
        return (
            a.connected
            and b.connected
            and self.root(a.first.name) == self.root(b.first.name)
        )

    def _verified(self, x: TokenSet, y: TokenSet) -> SimilarPair | None:
        overlap = len(np.intersect1d(x.tokens, y.tokens, assume_unique=True))
        union = x.size + y.size - overlap
        return (
            SimilarPair(*sorted((x.name, y.name)), overlap, union)
            if 100 * overlap >= self._percent * union
            else None
        )
