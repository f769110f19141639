"""Compressed integer sequences with vectorized random access directly from a buffer."""

import numpy as np

from tillroll.llm.runs import run_offsets, run_lengths, run_starts

_SKIP_INTERVAL = 8


class PackedInts:
    """Non-negative integers, bit-packed at the width of the largest value."""

    def __init__(self, buffer: bytes | memoryview):
        words = np.frombuffer(buffer, "<u8")
        self._width = int(words[0])
        self._words = words[1:]
        self._next_words = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        width = int(values.max(initial=0)).bit_length()
        bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8),
            1,
            width,
            bitorder="little",
        )
        return width.to_bytes(8, "little") + _pack_word_aligned(bits) + bytes(16)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        values = (self._words.take(word_indices) >> shifts) | (
            self._next_words.take(word_indices) << (64 - shifts)
        )
        return values.view(np.int64) & ((1 << self._width) - 1)


class EliasFano:
    """A sorted integer sequence encoded in about ``2 + log2(range / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: the number of zeros before the
    i-th set bit equals the high part of the i-th value. Loading a sequence indexes that bit vector and samples
    values at a fixed interval as skip pointers, which keep searches fast regardless of the value distribution.
    """

    def __init__(self, buffer: bytes | memoryview):
        self._least, self._n_low, n_bytes = np.frombuffer(buffer, "<i8", 3).tolist()
        bits = np.unpackbits(
            np.frombuffer(buffer, np.uint8, n_bytes, 24), bitorder="little"
        ).view(bool)
        self._high = np.flatnonzero(bits) - np.arange(np.count_nonzero(bits))
        self._low = PackedInts(memoryview(buffer)[24 + n_bytes :])
        self._skips = self[np.arange(_SKIP_INTERVAL - 1, len(self), _SKIP_INTERVAL)]

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        min_value = int(values[0]) if len(values) else 0
        offsets = values - min_value
        n_low = max(
            (int(offsets.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        set_bits = (offsets >> n_low) + np.arange(len(values))
        bits = np.zeros(set_bits.max(initial=0) + 1, bool)
        bits[set_bits] = True
        high = _pack_word_aligned(bits)
        header = np.array([min_value, n_low, len(high)], "<i8").tobytes()
        return header + high + PackedInts.encode(offsets & ((1 << n_low) - 1))

    def __len__(self) -> int:
        return len(self._high)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._least + (
            self._high.take(positions) << self._n_low | self._low[positions]
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        positions = _SKIP_INTERVAL * np.searchsorted(self._skips, targets)
        step = _SKIP_INTERVAL if len(self) else 0
        while step := step // 2:
            positions += step * (
                self[np.minimum(positions + (step - 1), len(self) - 1)] < targets
            )
        return np.minimum(positions, len(self))

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target, or -1 if it is not found."""
        if not len(self):
            return np.full(len(targets), -1)
        positions = np.minimum(self.successors(targets), len(self) - 1)
        return np.where(self[positions] == targets, positions, -1)


class TrieLevel:
    """One level of a trie, stored as two Elias-Fano sequences (Pibiri and Venturini, 2017).

    The pointers hold the start offset of each parent's children. Each child's word id is added to the last
    encoded value of the preceding parent, which makes the whole level monotonically increasing.
    """

    def __init__(self, pointers: bytes | memoryview, words: bytes | memoryview):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)

    @staticmethod
    def encode(
        n_parents: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[bytes, bytes]:
        """Encode a level from children sorted by parent and then by word id. Word ids must be positive."""
        n_children = np.bincount(parents, minlength=n_parents)
        pointers = run_offsets(n_children)
        bases = run_offsets(np.append(0, words)[pointers[1:]] * (n_children > 0))
        return EliasFano.encode(pointers), EliasFano.encode(
            np.append(0, words + bases[parents])
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the position in this level of each (parent, word) pair, or -1 if it is missing or the parent is -1."""
        valid_indices = np.flatnonzero((parents >= 0) & (words > 0))
        new_context = run_starts(parents.take(valid_indices))
        contexts = parents[valid_indices[new_context]]
        repeats = run_lengths(new_context)
        # The word sequence has a leading 0, so a parent's pointer indexes its base value and its children follow.
        matches = self._words.find(
            self._words[self._pointers[contexts]].repeat(repeats)
            + words.take(valid_indices)
        )
        is_child = (matches > 0) & (
            matches <= self._pointers[contexts + 1].repeat(repeats)
        )
        positions = np.full(len(words), -1)
        positions[valid_indices[is_child]] = matches[is_child] - 1
        return positions


def _pack_word_aligned(bits: np.ndarray) -> bytes:
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed + bytes(-len(packed) % 8)
