"""SentencePiece as a weighted finite-state transducer over the tropical semiring.

Three transducers are composed with the input text, and the encoding is the output along the shortest path:

- the *normaliser* applies the model's ``rewrites``, escapes spaces, adds the dummy prefix and may drop extra spaces;
- the *lexicon* matches pieces; out-of-vocabulary characters use byte fallback if available, or the unknown piece;
- the *grammar* assigns each piece a weight, given the previous piece.

For a unigram model the weight is the negated score. BPE has no such additive objective, but its output is the unique
sequence in which every adjacent pair, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
2023). Such pairs have weight 0 and all others infinity, so the shortest path exactly matches standard BPE merging.

The whitespace rules and lexicon are compiled into one deterministic transducer whose arcs list the pieces ending there.
Both it and the grammar are expanded lazily: each arc is computed on first use and then cached.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, Piece, PieceModel
from tillroll.llm.rewrites import RuleNormalizer
from tillroll.llm.runs import run_offsets
from tillroll.llm.texts import BoundedCache

SPACE_MARK = "\u2581"
_UNKNOWN_SURFACE = " \u2047 "
_AT_START, _IN_TEXT, _AFTER_SPACE = range(3)
_REMEMBERED_ARCS = 600_000
_REMEMBERED_WORDS = 1_000_000

# The normaliser mode and the longest suffix of the consumed text that is a proper prefix of some piece.
_State = tuple[int, str]


@dataclass(slots=True, eq=False)
class _Piece:
    text: str
    # Negative offset from the end of the piece to its start.
    back: int
    ids: bytes
    # Weights of the incoming grammar arcs, keyed by the previous piece.
    weights: dict


class Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._prefixes = {
            text[:length] for text in self._scores for length in range(1, len(text))
        }
        self._ids = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._unknown = next(
            piece.text for piece in model.pieces if piece.kind == UNKNOWN
        )
        self._rewrite = (
            RuleNormalizer(model.rewrites).rewrite if model.rewrites else str
        )
        self._fallback_weight = 10 - min(self._scores.values(), default=0)
        self._later_words = BoundedCache(self._shortest_path, _REMEMBERED_WORDS)
        # If no piece spans a word boundary, all paths converge there and words can be encoded independently.
        spans_words = any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in self._scores
        )
        spaces = f" {SPACE_MARK}"
        self._words = re.compile(
            "(?s).+" if spans_words else f"[{spaces}]*+[^{spaces}]+|[{spaces}]+"
        ).findall
        self._forget_arcs()

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as piece ids, packed as 32-bit integers."""
        model = self._model
        normalised = self._rewrite(text)
        if model.squeezes_spaces:
            normalised = normalised.rstrip(f" {SPACE_MARK}")
        elif model.adds_prefix and text and not normalised:
            return self._shortest_path(" ")
        first_word, *rest = self._words(normalised) or [""]
        ids = self._shortest_path(first_word, _AT_START) + b"".join(
            map(self._later_words.__getitem__, rest)
        )
        return (
            ids
            if model.has_bytes
            else self._with_unknown_runs_joined(np.frombuffer(ids, np.int32))
        )

    def _with_unknown_runs_joined(self, ids: np.ndarray) -> bytes:
        return ids[
            (ids != self._ids[self._unknown]) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()

    def _shortest_path(self, text: str, mode: int = _IN_TEXT) -> bytes:
        """Run a Viterbi search. One path per position suffices: BPE has only one and unigram weights ignore context."""
        distances = [0.0]
        last_pieces = [self._no_piece]
        state = self._starts[mode]
        for character in text:
            state, steps = state.get(character) or self._new_arc(state, character)
            for candidates in steps:
                min_distance = math.inf
                for piece in candidates:
                    previous = last_pieces[piece.back]
                    weight = piece.weights.get(previous)
                    distance = distances[piece.back] + (
                        self._weigh(previous, piece) if weight is None else weight
                    )
                    if distance < min_distance:
                        min_distance, best_piece = distance, piece
                        if not distance:
                            break
                distances.append(min_distance)
                last_pieces.append(best_piece)
        output, position = [], len(last_pieces) - 1
        while position:
            output.append(last_pieces[position].ids)
            position += last_pieces[position].back
        output.reverse()
        return b"".join(output)

    def _new_arc(self, arcs: dict, character: str) -> tuple[dict, list[list[_Piece]]]:
        """Build and cache an arc: the next state and the pieces ending at each normalised symbol, longest first."""
        (mode, prefix), steps = arcs[None], []
        mode, normalised = self._normalise(mode, character)
        for symbol in normalised:
            suffixes = [prefix[start:] + symbol for start in range(len(prefix) + 1)]
            steps.append(
                [
                    self._piece(suffix)
                    for suffix in suffixes
                    if suffix in self._scores or suffix == symbol
                ]
            )
            prefix = next(
                (suffix for suffix in suffixes if suffix in self._prefixes), ""
            )
        arcs[character] = arc = self._arcs_of((mode, prefix)), steps
        self._count_arc()
        return arc

    def _normalise(self, mode: int, character: str) -> tuple[int, str]:
        if character == " " and self._model.squeezes_spaces:
            return (_AT_START if mode == _AT_START else _AFTER_SPACE), ""
        needs_space_mark = mode == _AFTER_SPACE or (
            mode == _AT_START and self._model.adds_prefix
        )
        return _IN_TEXT, SPACE_MARK * needs_space_mark + character.replace(
            " ", SPACE_MARK
        )

    def _weigh(self, previous: _Piece, piece: _Piece) -> float:
        if self._model.is_bpe:
            neighbours = [previous.text, piece.text] if previous.text else [piece.text]
            weight = (
                0.0
                if self._merged(previous.text + piece.text) == neighbours
                else math.inf
            )
        else:
            weight = -self._scores.get(piece.text, -self._fallback_weight)
        piece.weights[previous] = weight
        self._count_arc()
        return weight

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, taking the highest-scoring pair first and the leftmost on ties."""
        symbols, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:], strict=False)
        ]:
            best_index = scores.index(max(scores))
            if scores[best_index] == -math.inf:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        return symbols

    def _piece(self, text: str) -> _Piece:
        if text not in self._pieces:
            tokens = [text] if text in self._scores else self._fallback(text)
            ids = np.array([self._ids[token] for token in tokens], np.int32).tobytes()
            self._pieces[text] = _Piece(text, -len(text), ids, {})
        return self._pieces[text]

    def _fallback(self, character: str) -> list[str]:
        return (
            [f"<0x{byte:02X}>" for byte in character.encode()]
            if self._model.has_bytes
            else [self._unknown]
        )

    def _arcs_of(self, state: _State) -> dict:
        """Return a state's outgoing arcs, keyed by character. The ``None`` key holds the state itself."""
        return self._states.setdefault(state, {None: state})

    def _count_arc(self) -> None:
        self._n_arcs += 1
        if self._n_arcs > _REMEMBERED_ARCS:
            self._forget_arcs()

    def _forget_arcs(self) -> None:
        self._states, self._pieces, self._n_arcs = {}, {}, 0
        self._starts = {
            mode: self._arcs_of((mode, "")) for mode in (_AT_START, _IN_TEXT)
        }
        self._no_piece = self._piece("")


class Decoder:
    """Decodes piece ids to text. The inverse transducer has exactly one path for any id sequence."""

    def __init__(self, model: PieceModel):
        decoders = {
            NORMAL: lambda text: text.replace(SPACE_MARK, " ").encode(),
            BYTE: lambda text: bytes.fromhex(text[3:5]),
            UNKNOWN: lambda text: _UNKNOWN_SURFACE.encode(),
            CONTROL: lambda text: b"",
        }
        pieces = [*model.pieces, Piece("", 0, UNKNOWN)]
        prefix = SPACE_MARK if model.adds_prefix or model.squeezes_spaces else ""
        # Surface forms of all pieces: the mid-text forms, followed by the start-of-text forms.
        self._surfaces = pa.array(
            [
                decoders[piece.kind](piece.text.removeprefix(mark))
                for mark in ("", prefix)
                for piece in pieces
            ]
        )
        self._is_spelt = np.array([piece.kind != CONTROL for piece in pieces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        fallback_id = len(self._is_spelt) - 1
        ids = np.where((ids < 0) | (ids > fallback_id), fallback_id, ids)
        offsets = run_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        non_control_positions = np.append(
            np.flatnonzero(self._is_spelt.take(ids)), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self._is_spelt)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = [text.decode(errors="replace") for text in joined.to_pylist()]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)
