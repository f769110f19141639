"""Apply a SentencePiece model's normalization rules, such as NFKC or case folding.

The model file stores the rules as a double-array DFA over UTF-8 bytes, followed by the replacement strings.
The longest matching rule is applied at each position in the text.
"""

import numpy as np

from tillroll.llm.texts import BoundedCache

# Bit masks for the fields of a 32-bit double-array cell, as defined by the file format.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_WIDE_OFFSET = 0x200
_VALUE = 0x7FFFFFFF
_WORD_CACHE_SIZE = 200_000


class RuleNormalizer:
    def __init__(self, charsmap: bytes):
        n_bytes = int.from_bytes(charsmap[:4], "little")
        cells = np.frombuffer(charsmap, "<u4", n_bytes // 4, 4).astype(np.int64)
        targets = np.arange(len(cells)) ^ (
            cells >> 10 << np.where(cells & _WIDE_OFFSET, 8, 0)
        )
        self._cells = cells.tolist()
        self._targets = targets.tolist()
        self._replacements = charsmap[4 + n_bytes :]
        self._spans_words = _has_space_transition(cells, targets)
        self._words = BoundedCache(self._apply_rules, _WORD_CACHE_SIZE)

    def rewrite(self, text: str) -> str:
        return " ".join(
            map(
                self._words.__getitem__,
                [text] if self._spans_words else text.split(" "),
            )
        )

    def _apply_rules(self, text: str) -> str:
        source, parts, pos = text.encode(), [], 0
        while pos < len(source):
            replacement, pos = self._longest_rule(source, pos)
            parts.append(replacement)
        return b"".join(parts).decode()

    def _longest_rule(self, source: bytes, start: int) -> tuple[bytes, int]:
        """Return the longest match's replacement and the next offset. If no rule matches, pass one byte through."""
        state = self._targets[0]
        longest_match = (source[start : start + 1], start + 1)
        for pos in range(start, len(source)):
            transition = state ^ source[pos]
            if self._cells[transition] & _LABEL != source[pos]:
                break
            state = self._targets[transition]
            if self._cells[transition] & _ENDS_RULE:
                offset = self._cells[state] & _VALUE
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match


def _has_space_transition(cells: np.ndarray, targets: np.ndarray) -> bool:
    """Check whether any reachable state has a transition on a space."""
    visited = frontier = targets[:1]
    while len(frontier):
        transitions = frontier[:, None] ^ np.arange(256)
        exists = (cells[transitions] & _LABEL) == np.arange(256)
        if exists[:, ord(" ")].any():
            return True
        frontier = np.setdiff1d(targets[transitions[exists]], visited)
        visited = np.append(visited, frontier)
    return False
