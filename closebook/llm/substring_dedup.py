"""Substring deduplication: remove passages seen earlier in the corpus, using fixed-block anchors.

1. Split each text into non-overlapping anchors of half a window, so every window contains a complete anchor.
   Index the anchors and probe the index with the word n-gram of the same length at every position of every text.
2. Extend both sides of a hit to a full window at every possible anchor alignment. Extensions are grouped by
   fingerprint rather than compared pairwise, so the cost stays linear even for a passage with a million copies.
3. Merge adjacent extensions with adjacent sources into maximal repeats and remove their words.

Windows are compared by fingerprints of more than 96 bits, not by their text.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from closebook.llm.blocks import BLOCK_BYTES, Block, BlockExchange, Records, TextBlocks
from closebook.llm.frames import select_id_and_text, materialize_with_cleanup
from closebook.llm.words import rolling_hashes, split_words

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, kept_text string,
    repeats array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"""


class _BlockCorpus:
    """The tokenized texts of one block. `place` holds each word's position among the words of its document ID."""

    def __init__(self, block: Block):
        self._block = block
        self.words = split_words(block.rows["text"])
        self._hashes = self.words.hashes()
        self._has_id = block.rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        self._ids = block.rows["doc_id"].fill_null(0).to_numpy()
        words_per_id = np.diff(self.words.offsets[run_offsets(self._ids)])
        self.place = concat_ranges(np.zeros_like(words_per_id), words_per_id).astype(
            np.int32
        )

    def starts(self, width: int) -> np.ndarray:
        return concat_ranges(
            self.words.offsets[:-1], self.words.window_counts(width) * self._has_id
        )

    def rows(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, starts, side="right") - 1

    def ids(self, starts: np.ndarray) -> np.ndarray:
        return self._ids[self.rows(starts)]

    def keys(self, starts: np.ndarray, width: int) -> np.ndarray:
        return self._block.keys(rolling_hashes(self._hashes[0], starts, width))

    def checks(self, starts: np.ndarray, width: int) -> np.ndarray:
        return rolling_hashes(self._hashes[1], starts, width)


def _anchor_width(window: int) -> int:
    return (window + 1) // 2


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _factorise_fingerprints(keys: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Assign a zero-based integer code to each distinct (key, checksum) fingerprint."""
    return pd.factorize(pd.factorize(keys)[0] * len(keys) + pd.factorize(checksums)[0])[
        0
    ]


def _anchors_and_probes(window: int, block: Block) -> Records:
    corpus = _BlockCorpus(block)
    width = _anchor_width(window)
    starts = corpus.starts(width)
    probes = corpus.keys(starts, width)
    anchors = pd.unique(probes[corpus.place[starts] % width == 0])
    codes, keys = pd.factorize(np.concatenate((anchors, probes)))
    probe_counts = np.bincount(codes[len(anchors) :], minlength=len(keys))
    return {
        "key": keys,
        "is_anchor": np.arange(len(keys)) < len(anchors),
        "probes": np.minimum(probe_counts, 2),
    }


def _find_hits(records: Records) -> tuple[np.ndarray, Records]:
    """Flag records that match an anchor. Every anchor matches itself, so a hit requires at least two probes."""
    index = pd.Index(pd.unique(records["key"][records["is_anchor"]]))
    anchor_codes = index.get_indexer(records["key"])
    is_hit = anchor_codes >= 0
    is_hit[is_hit] = (
        np.bincount(anchor_codes[is_hit], records["probes"][is_hit])[
            anchor_codes[is_hit]
        ]
        > 1
    )
    return is_hit, {}


def _extend_hits(window: int, block: Block) -> Records:
    """Extend hits to full windows and return the first occurrence of each window in the block."""
    corpus = _BlockCorpus(block)
    width = _anchor_width(window)
    probe_starts = corpus.starts(width)
    is_hit = np.zeros(len(corpus.place), bool)
    is_hit[probe_starts] = _is_in(
        corpus.keys(probe_starts, width), block.replies["key"]
    )
    cumulative_hits = lengths_to_offsets(is_hit)
    starts = corpus.starts(window)
    starts = starts[cumulative_hits[starts + width] > cumulative_hits[starts]]
    keys = corpus.keys(starts, window)
    checksums = corpus.checks(starts, window)
    _, first_idx, counts = np.unique(
        _factorise_fingerprints(keys, checksums), return_index=True, return_counts=True
    )
    starts = starts[first_idx]
    return {
        "key": keys[first_idx],
        "check": checksums[first_idx],
        "doc_id": corpus.ids(starts),
        "place": corpus.place[starts],
        "from_anchor": is_hit[starts + -corpus.place[starts] % width],
        "recurs": counts > 1,
    }


def _find_first_occurrences(records: Records) -> tuple[np.ndarray, Records]:
    """Match each extension to the earliest anchor extension with the same fingerprint."""
    codes = _factorise_fingerprints(records["key"], records["check"])
    anchored_idx = np.flatnonzero(records["from_anchor"])
    anchored_idx = anchored_idx[np.argsort(records["doc_id"][anchored_idx])]
    anchored_codes, first_idx = np.unique(codes[anchored_idx], return_index=True)
    source_idx = np.full(len(codes), -1)
    source_idx[anchored_codes] = anchored_idx[first_idx]
    source_idx = source_idx[codes]
    is_matched = (source_idx >= 0) & (
        (source_idx != np.arange(len(source_idx))) | records["recurs"]
    )
    return is_matched, {
        name: records[name][source_idx[is_matched]] for name in _SOURCE_FIELDS
    }


def _find_repeated_windows(
    corpus: _BlockCorpus, window: int, sources: Records
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each duplicate window, with the document ID and position of its first occurrence."""
    starts = corpus.starts(window)
    keys = corpus.keys(starts, window)
    is_candidate = _is_in(keys, sources["key"])
    starts = starts[is_candidate]
    num_sources = len(sources["key"])
    source_idx = _factorise_fingerprints(
        np.concatenate((sources["key"], keys[is_candidate])),
        np.concatenate((sources["check"], corpus.checks(starts, window))),
    )[num_sources:]
    starts = starts[source_idx < num_sources]
    source_idx = source_idx[source_idx < num_sources]
    source_ids = sources["doc_id"][source_idx]
    source_positions = sources["place"][source_idx].astype(np.int64)
    is_duplicate = (source_ids != corpus.ids(starts)) | (
        source_positions != corpus.place[starts]
    )
    return (
        starts[is_duplicate],
        source_ids[is_duplicate],
        source_positions[is_duplicate],
    )


def _remove_repeats(window: int, block: Block) -> pa.Table:
    corpus = _BlockCorpus(block)
    offsets = corpus.words.offsets
    starts, source_ids, source_positions = _find_repeated_windows(
        corpus, window, block.replies
    )
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (np.diff(starts) != 1)
        | (np.diff(source_positions) != 1)
        | (source_ids[1:] != source_ids[:-1])
    )
    lengths = (
        np.diff(np.append(np.flatnonzero(is_run_start), len(is_run_start))) + window - 1
    )
    starts = starts[is_run_start]
    repeats = pa.StructArray.from_arrays(
        [
            starts - offsets[corpus.rows(starts)],
            lengths,
            source_ids[is_run_start],
            source_positions[is_run_start],
        ],
        ["start", "length", "source_id", "source_start"],
    )
    deltas = np.bincount(starts, minlength=offsets[-1] + 1) - np.bincount(
        starts + lengths, minlength=offsets[-1] + 1
    )
    is_removed = np.cumsum(deltas)[:-1] > 0
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[offsets]),
            "kept_text": corpus.words.joined(~is_removed),
            "repeats": list_array(np.searchsorted(starts, offsets), repeats),
        }
    )


_SOURCE_FIELDS = {"check": "<u8", "doc_id": "<i8", "place": "<i4"}
_HITS_EXCHANGE = BlockExchange({"is_anchor": "?", "probes": "u1"}, {}, _find_hits)
_SOURCES_EXCHANGE = BlockExchange(
    {**_SOURCE_FIELDS, "from_anchor": "?", "recurs": "?"},
    _SOURCE_FIELDS,
    _find_first_occurrences,
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller ID or earlier in the same document.

    For each row, returns `doc_id`, `n_words`, `n_removed`, `kept_text` (the remaining words, joined by single spaces)
    and `repeats` (the removed passages and their first occurrences, as zero-based word offsets).

    Null and empty texts have no words, and long texts are never truncated. Rows with the same ID are ordered by
    text, so a duplicate row counts as a repeat of the first. Rows with a null ID keep all their words and are never
    used as a source. Other columns are ignored, empty input produces empty output, and `block_bytes` does not
    affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = TextBlocks(select_id_and_text(docs, id_column, text_column), block_bytes)
    hits = blocks.ask(partial(_anchors_and_probes, window), _HITS_EXCHANGE)
    hits = hits._replace(
        messages=materialize_with_cleanup(docs.sparkSession, lambda: hits.messages)
    )
    sources = blocks.ask(partial(_extend_hits, window), _SOURCES_EXCHANGE, hits)
    return blocks.apply(partial(_remove_repeats, window), _RESULT_SCHEMA, sources)
