"""Text edits. Each edit replaces the code points in the half-open range ``[start, end)``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.functions import ColumnOrName

Edit = tuple[int, int, str]

_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "replacement": pa.string()})
)


def build_masking_edits(spans: ColumnOrName, placeholder: str) -> Column:
    """Build edits that mask an array of spans. Overlapping or adjacent spans are merged into one placeholder."""

    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def build_edits(span_lists: pa.Array) -> pa.Array:
        bounds = (
            [(span["start"], span["end"]) for span in row_spans or []]
            for row_spans in span_lists.to_pylist()
        )
        return pa.array(
            [spans_to_edits(row_bounds, placeholder) for row_bounds in bounds],
            _EDITS_TYPE,
        )

    return build_edits(spans)


def spans_to_edits(bounds: Iterable[tuple[int, int]], placeholder: str) -> list[Edit]:
    edits = []
    for start, end in sorted(bounds):
        if edits and start <= edits[-1][1]:
            start, prev_end, _ = edits.pop()
            end = max(end, prev_end)
        edits.append((start, end, placeholder))
    return edits


def normalize_edits(
    edits: Iterable[dict | None] | None, text_length: int
) -> list[Edit]:
    """Sort edits and clip each one so that it stays within the text and does not overlap earlier edits.

    Edits with a null start or end are ignored. A null replacement deletes the span.
    """
    valid_edits = [
        edit
        for edit in edits or []
        if edit and None not in (edit["start"], edit["end"])
    ]
    result, cursor = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"], start), text_length)
        result.append((start, cursor, edit["replacement"] or ""))
    return result


def apply_text_edits(
    text: str, edits: Sequence[Edit], begin: int = 0, stop: int | None = None
) -> str:
    """Return ``text[begin:stop]`` with the edits applied. They must be sorted, disjoint and within that range."""
    parts = []
    for start, end, replacement in edits:
        parts += [text[begin:start], replacement]
        begin = end
    return "".join([*parts, text[begin:stop]])
