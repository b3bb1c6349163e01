"""A minimal acyclic finite-state transducer (FST) from words to token ids, queried from a memory-mapped file.

Words with a common prefix share its arcs. Ids are emitted as soon as they are unambiguous, which lets words
share common suffixes too (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential
Transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

# End-of-word label. This byte never occurs in UTF-8.
_END_LABEL = 0xFF
# Number of 64-bit masks needed to cover a state's 256 possible labels.
_MASKS = 4

TokenIds = tuple[int, ...]
Arc = tuple[int, TokenIds, int]


def _build_minimal_states(
    word_to_ids: Mapping[str, Sequence[int]],
) -> list[tuple[Arc, ...]]:
    """Build each state's arcs as (label, output, target). State 0 is accepting, and the last is the start state."""
    state_ids: dict[tuple[Arc, ...], int] = {(): 0}

    def build_arcs(entries: list[tuple[bytes, TokenIds]], depth: int) -> list[Arc]:
        branches = groupby(entries, lambda entry: entry[0][depth])
        return [
            (label, *build_state(list(branch), depth + 1)) for label, branch in branches
        ]

    def build_state(
        entries: list[tuple[bytes, TokenIds]], depth: int
    ) -> tuple[TokenIds, int]:
        if depth == len(entries[0][0]):
            return entries[0][1], 0
        arcs = build_arcs(entries, depth)
        output_prefix = commonprefix([output for _, output, _ in arcs])
        state = tuple(
            (label, output[len(output_prefix) :], target)
            for label, output, target in arcs
        )
        return output_prefix, state_ids.setdefault(state, len(state_ids))

    start_arcs = build_arcs(
        sorted(
            (word.encode() + bytes([_END_LABEL]), tuple(ids))
            for word, ids in word_to_ids.items()
        ),
        0,
    )
    return [*state_ids, tuple(start_arcs)]


def compile_lexicon(word_to_ids: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a mapping from words to token ids into the bytes of a lexicon file (Arrow IPC)."""
    states = _build_minimal_states(word_to_ids)
    arcs = list(chain.from_iterable(states))
    labels = np.array([label for label, _, _ in arcs], np.int64)
    mask_idx = (
        np.repeat(np.arange(len(states)), [len(state) for state in states]) * _MASKS
        + labels // 64
    )
    masks = np.zeros(len(states) * _MASKS, np.uint64)
    np.bitwise_or.at(masks, mask_idx, np.uint64(1) << (labels % 64).astype(np.uint64))
    arrays = {
        "masks": masks,
        "first_arc": lengths_to_offsets(np.bitwise_count(masks)).astype(np.int32),
        "targets": np.array([target for _, _, target in arcs], np.int32),
        "first_id": lengths_to_offsets([len(output) for _, output, _ in arcs]).astype(
            np.int32
        ),
        "ids": np.fromiter(
            chain.from_iterable(output for _, output, _ in arcs), np.int32
        ),
    }
    batch = pa.record_batch(
        {
            name: list_array(np.array([0, len(array)]), array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A memory-mapped lexicon file. All Python workers on a machine share its pages."""

    def __init__(self, path: str):
        arrays = (
            column.values.to_numpy()
            for column in pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
        )
        self._masks, self._first_arc, self._targets, self._first_id, self._ids = arrays
        self.states = len(self._masks) // _MASKS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and the token ids of those words.

        The traversal is vectorised across words and consumes one byte per step.
        """
        offsets, utf8_bytes = get_utf8_buffers(words)
        labels = np.insert(utf8_bytes, offsets[1:], _END_LABEL)
        active_words = np.arange(len(words))
        position = offsets[:-1] + active_words
        state = np.full(len(words), self.states - 1)
        is_known = np.zeros(len(words), bool)
        emitting_words = [active_words[:0]]
        emitting_arcs = [active_words[:0]]
        while len(active_words):
            label = labels[position]
            mask_idx = state * _MASKS + (label >> 6)
            bit = np.uint64(1) << (label & 63)
            mask = self._masks[mask_idx]
            matched = np.flatnonzero(mask & bit)
            arc = (self._first_arc[mask_idx] + np.bitwise_count(mask & (bit - 1)))[
                matched
            ]
            active_words = active_words[matched]
            position = position[matched] + (label[matched] != _END_LABEL)
            state = self._targets[arc]
            has_output = self._first_id[arc + 1] > self._first_id[arc]
            emitting_words.append(active_words[has_output])
            emitting_arcs.append(arc[has_output])
            is_known[active_words[state == 0]] = True
        word_idx = np.concatenate(emitting_words)
        arc = np.concatenate(emitting_arcs)
        sort_idx = np.argsort(word_idx, kind="stable")
        sort_idx = sort_idx[is_known[word_idx[sort_idx]]]
        word_idx, arc = word_idx[sort_idx], arc[sort_idx]
        output_lengths = self._first_id[arc + 1] - self._first_id[arc]
        token_counts = np.bincount(word_idx, output_lengths, len(words)).astype(
            np.int64
        )[is_known]
        return is_known, list_array(
            lengths_to_offsets(token_counts),
            self._ids[concat_ranges(self._first_id[arc], output_lengths)],
        )
