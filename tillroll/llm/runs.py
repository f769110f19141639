"""Index arithmetic for ragged arrays, stored as consecutive short runs in a flat array."""

import numpy as np


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, run_offsets(lengths)[:-1][lengths > 0])
    return sums


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask from ``run_starts``."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run."""
    return concat_ranges(np.zeros_like(lengths), lengths)
