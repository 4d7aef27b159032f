"""Vectorized word tokenization of a batch of texts, represented as UTF-8 byte offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caseloom.llm.blocks import changes, run_end_mask, to_span_lists

# Word separators. Both sets are ASCII-only, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually instead of vectorized.
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the newline-terminated texts as one buffer, with their start and final end offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = np.frombuffer(
        terminated.buffers()[1], np.int32, len(terminated) + 1
    ).astype(np.int64)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the whole batch.

    A null text has no words. ``lower`` lowercases only the ASCII letters A-Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self.bounds = concat_texts(texts)
        self.data = data.lower() if lower else data
        self.between = byte_mask(self.data, separators)
        self._edges = np.flatnonzero(np.diff(self.between, prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.sizes = self.ends - self.starts
        # Per text: the index of its first word and its word count.
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def position(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its own text."""
        return word_indices - self.first[self.owner[word_indices]]

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owner, values, len(self.counts))

    def take(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the given words, or of all words by default."""
        word_indices = np.arange(len(self)) if word_indices is None else word_indices
        return split_at_offsets(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_indices
        )

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        sizes = self.sizes if prefix is None else np.minimum(self.sizes, prefix)
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        first_chunk = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_chunk + sizes.view(np.uint64) * GOLDEN_RATIO)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[bytes_left > 8]
        for index, start in zip(pending, self.starts[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + sizes[index]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each ``length``-word n-gram within a text."""
        start_indices = np.flatnonzero(self.remaining() >= length)
        # Combine the hashes of 1, 2, 4, ... word windows according to the set bits of the length.
        partial_hashes = self.hashes()
        width = 1
        hashes = np.zeros(len(start_indices), np.uint64)
        offset = 0
        while len(start_indices):
            if length & width:
                hashes = mix64(
                    hashes * GOLDEN_RATIO + partial_hashes[start_indices + offset]
                )
                offset += width
            if offset == length:
                break
            partial_hashes = mix64(
                partial_hashes[:-width] * GOLDEN_RATIO + partial_hashes[width:]
            )
            width = 2 * width
        return start_indices, hashes

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the n-grams with the given starts and lengths, joined by single spaces."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        keep_mask = ~self.between
        keep_mask[self.ends] = True
        text = buffer[keep_mask].tobytes()
        offsets = np.append(0, np.cumsum(self.sizes + 1))
        starts = memoryview(offsets[start_indices])
        ends = memoryview(offsets[start_indices + lengths] - 1)
        return map(text.__getitem__, map(slice, starts, ends))

    def covered_by(
        self, starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words inside any span. Span bounds are relative to their text."""
        first_word = self.first[text_indices]
        word_count = self.counts[text_indices]
        return coverage_mask(
            len(self),
            first_word + np.minimum(starts, word_count),
            first_word + np.minimum(ends, word_count),
        )

    def spans_of(self, mask: np.ndarray) -> pa.ListArray:
        """Return, for each text, the spans of consecutive words selected by ``mask``."""
        word_indices = np.flatnonzero(mask)
        is_run_start = changes(
            word_indices - np.arange(len(word_indices)), self.owner[word_indices]
        )
        first_words = word_indices[is_run_start]
        last_words = word_indices[run_end_mask(is_run_start)]
        return to_span_lists(
            self.position(first_words),
            self.position(last_words) + 1,
            self.owner[first_words],
            len(self.counts),
        )
