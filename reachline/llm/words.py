"""Word tokenization for batches of texts, vectorized over the raw bytes to avoid a per-word loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and maps every non-alphanumeric ASCII character to 0.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[self.data != 0], sizes_to_offsets(self.lengths)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = sizes_to_group_positions(
            (lengths[long_word_idx] - 1) // 8
        )
        word_idx = long_word_idx[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(extend(offset.astype(np.uint64), chunks)))
        return hashes


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z and keeping byte offsets."""
    raw, offsets = to_utf8_buffers(texts)
    data = np.frombuffer(raw.tobytes().translate(_WORD_BYTE_TABLE) + bytes(8), np.uint8)
    in_word = data != 0
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    last_byte_idx = np.flatnonzero(in_word[:-1] & ~continues_word[1:])
    return TokenizedTexts(
        data, starts, last_byte_idx + 1 - starts, np.searchsorted(starts, offsets)
    )


def split_unicode_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased runs of Unicode letters, marks and digits."""
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "))
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer of a ``large_string`` array and the offsets of its values."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_string`` array from UTF-8 data and offsets. Inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def extend(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each sequence after appending one more element."""
    return hashes * _HASH_MULTIPLIER + next_values


def shingle_hashes(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles in text order, along with each text's offsets.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    hashes, counts = words.hashes(), words.counts()
    n_shingles = np.maximum(counts - shingle_size + 1, np.minimum(counts, 1))
    text_idx, position = sizes_to_group_positions(n_shingles)
    first_word_idx = words.bounds[text_idx] + position
    n_words = counts[text_idx]
    shingles = hashes[first_word_idx]
    for step in range(1, shingle_size):
        shingles = extend(
            shingles, hashes.take(first_word_idx + step, mode="clip") * (step < n_words)
        )
    return mix64(shingles), sizes_to_offsets(n_shingles)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert 64-bit hashes to one ``array<bigint>`` per group."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
