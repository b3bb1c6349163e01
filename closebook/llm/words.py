"""Word tokenization and rolling n-gram hashes for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closebook.llm.arrays import list_array, lengths_to_offsets, concat_ranges

# An odd multiplier, 2^64 divided by the golden ratio, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text `i` consists of the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes, with one column per word of each text."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary_bytes)), "<u8"
        ).reshape(-1, 2)
        return np.ascontiguousarray(digests.T).take(self.codes, axis=1)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of `width` words in each text."""
        return np.maximum(np.diff(self.offsets) - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index in `codes` of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, separated by single spaces."""
        words = self.vocabulary.take(self.codes[keep_mask])
        return pc.binary_join(
            list_array(lengths_to_offsets(keep_mask)[self.offsets], words), " "
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        codes[is_word],
        encoded.dictionary,
    )


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray
) -> np.ndarray:
    """Compute a 64-bit rolling hash of the `width` words at each start index. The cost is independent of `width`."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[starts + width] - prefix_sums[starts]
    hashes *= np.cumprod(np.full(len(word_hashes), _HASH_BASE_INVERSE, np.uint64))[
        starts
    ]
    hashes ^= hashes >> 32
    return hashes
