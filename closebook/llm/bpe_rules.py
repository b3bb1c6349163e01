"""Vectorised pre-tokenization and merging for a lower-casing, byte-level BPE tokenizer with an end-of-word suffix."""

import json
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from closebook.llm.arrays import (
    interleave,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    get_utf8_buffers,
)

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters. They are in NFC, and all Unicode versions agree on their case and class.
_PLAIN_TEXT_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{17F}]*$"
_STALE = -1
_NO_TOKEN = -1
# Typical words need far fewer passes. Each pass scans whole words, so long words would be quadratic without a cap.
_MAX_VECTORISED_PASSES = 64


class BpeRules(NamedTuple):
    """BPE vocabulary and merge rules.

    Merge `i` replaces the id pair packed in `pairs[i]` with `merged[i]`. `byte_ids[1]` holds the end-of-word byte ids.
    """

    tokens: list[str]
    special_ids: dict[str, int]
    pattern: str
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible bytes to themselves, the rest to U+0100 onwards."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def parse_rules(tokenizer_json: str) -> BpeRules:
    """Parse BPE rules from `tokenizers` JSON. Raise `ValueError` if the tokenizer is unsupported."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        (spec["normalizer"] or {}).get("normalizers") != _NORMALISERS
        or [(step["type"], step.get("invert"), step.get("use_regex")) for step in steps]
        != [("Split", True, None), ("ByteLevel", None, False)]
        or not model.get("end_of_word_suffix")
        or spec["decoder"]
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer with word ends and no decoder"
        )
    vocabulary = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in (vocabulary | special_ids).items()
    }
    byte_ids = [
        [vocabulary[char + suffix] for char in _bytes_to_unicode()]
        for suffix in ("", model["end_of_word_suffix"])
    ]
    left, right, merged = np.array(
        [[vocabulary[part] for part in (a, b, a + b)] for a, b in model["merges"]]
    ).T
    merge_ranks = np.full(len(id_to_token), -1)
    merge_ranks[merged] = np.arange(len(merged))
    if (
        np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(merged))
    ).any():
        raise ValueError("a merge comes before one that makes its parts")
    tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
    pattern = steps[0]["pattern"]["Regex"]
    return BpeRules(
        tokens,
        special_ids,
        pattern,
        np.array(byte_ids, np.int32),
        left << 32 | right,
        merged,
    )


def split_chunks(rules: BpeRules, chunks: pa.Array) -> pa.ListArray:
    """Split each whitespace-delimited chunk into normalised words and special tokens.

    Plain chunks are split in a single regex pass. The rest fall back to the `tokenizers` library, because the
    result depends on the Unicode tables it was built with.
    """
    special_pattern = (
        "|".join(map(regex.escape, sorted(rules.special_ids, key=len, reverse=True)))
        or r"[^\s\S]"
    )
    is_plain = pc.and_not(
        pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN),
        pc.match_substring_regex(chunks, special_pattern),
    )
    lines = "\n".join(
        [*chunks.filter(is_plain).to_numpy(zero_copy_only=False), ""]
    ).lower()
    matches = pa.array(
        regex.findall(rf"\n|{rules.pattern}", lines, concurrent=False), pa.string()
    )
    is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    plain_words = list_array(
        np.append(0, np.cumsum(~is_newline)[is_newline]), matches.filter(~is_newline)
    )

    normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    splitter = pre_tokenizers.Split(Regex(rules.pattern), "removed", invert=True)
    special_regex = regex.compile(f"({special_pattern})")

    def pre_tokenize(part: str) -> list[str]:
        if part in rules.special_ids:
            return [part]
        return [
            word
            for word, _ in splitter.pre_tokenize_str(normaliser.normalize_str(part))
        ]

    fallback_words = [
        [word for part in special_regex.split(chunk) for word in pre_tokenize(part)]
        for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
    ]
    return interleave(
        is_plain.to_numpy(zero_copy_only=False),
        plain_words,
        pa.array(fallback_words, plain_words.type),
    )


def _merge_by_queue(
    pair_ranks: dict[int, int], merged_ids: list[int], word: np.ndarray
) -> np.ndarray:
    """Apply a word's remaining merges in O(n log n) using a priority queue.

    Tokens are stored in a circular doubly linked list with a sentinel node.
    """
    nodes = np.append(word, np.int32(_NO_TOKEN))
    positions = np.arange(len(word) + 1, dtype=np.int32)
    ids, next_pos, prev_pos = map(
        memoryview, (nodes, np.roll(positions, -1), np.roll(positions, 1))
    )
    heap: list[int] = []

    def push_candidate(pos: int) -> None:
        if (rank := pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])) is not None:
            heappush(heap, rank << 32 | pos)

    for pos in range(len(word)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heappop(heap), 1 << 32)
        right_pos = next_pos[pos]
        if pair_ranks.get(ids[pos] << 32 | ids[right_pos]) == rank:
            ids[pos], ids[right_pos] = merged_ids[rank], _NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return nodes[nodes != _NO_TOKEN]


def _apply_remaining_merges(
    rules: BpeRules, word_idx: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Finish merging partially merged words and return each token's word index and id."""
    if not len(ids):
        return word_idx, ids
    pair_ranks = {pair: rank for rank, pair in enumerate(rules.pairs.tolist())}
    merged_ids = rules.merged.tolist()
    word_offsets = run_offsets(word_idx)
    words = [
        _merge_by_queue(pair_ranks, merged_ids, ids[start:end])
        for start, end in pairwise(word_offsets)
    ]
    return np.repeat(
        word_idx[word_offsets[:-1]], [len(word) for word in words]
    ), np.concatenate(words)


def merge_words(rules: BpeRules, words: pa.Array) -> pa.ListArray:
    """Encode non-empty words as token ids.

    Each vectorised pass merges all occurrences of the highest-priority pair in every unfinished word. The few
    words that exceed the pass limit are finished individually, with the same result.
    """
    offsets, utf8_bytes = get_utf8_buffers(words)
    word_idx = offsets_to_parent_indices(offsets)
    ids = rules.byte_ids[0][utf8_bytes]
    last_byte_pos = offsets[1:] - 1
    ids[last_byte_pos] = rules.byte_ids[1][utf8_bytes[last_byte_pos]]
    pair_index = pd.Index(rules.pairs)
    no_merge = len(rules.pairs)
    ranks = np.full(len(ids), _STALE, np.int32)
    finished = []
    while len(ids) and len(finished) < _MAX_VECTORISED_PASSES:
        stale_pos = np.flatnonzero(ranks == _STALE)
        next_pos = np.minimum(stale_pos + 1, len(ids) - 1)
        new_ranks = pair_index.get_indexer(
            ids[stale_pos].astype(np.int64) << 32 | ids[next_pos]
        )
        ranks[stale_pos] = np.where(
            (new_ranks >= 0)
            & (next_pos > stale_pos)
            & (word_idx[next_pos] == word_idx[stale_pos]),
            new_ranks,
            no_merge,
        )

        word_offsets = run_offsets(word_idx)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        is_active = min_ranks != no_merge
        finished.append((word_idx[~is_active], ids[~is_active]))

        # When occurrences of a pair overlap, as in "aaa", merge every other one, starting from the left.
        merge_pos = np.flatnonzero((ranks == min_ranks) & is_active)
        run_lengths = np.diff(run_offsets(merge_pos - np.arange(len(merge_pos))))
        merge_pos = merge_pos[
            concat_ranges(np.zeros_like(run_lengths), run_lengths) & 1 == 0
        ]
        ids[merge_pos] = rules.merged[ranks[merge_pos]]
        ranks[merge_pos] = ranks[merge_pos - 1] = _STALE
        is_active[merge_pos + 1] = False
        remaining = np.flatnonzero(is_active)
        word_idx = word_idx.take(remaining)
        ids = ids.take(remaining)
        ranks = ranks.take(remaining)
    word_idx, ids = map(
        np.concatenate, zip(*finished, _apply_remaining_merges(rules, word_idx, ids))
    )
    return list_array(
        lengths_to_offsets(np.bincount(word_idx, minlength=len(words))),
        ids[np.argsort(word_idx, kind="stable")],
    )
