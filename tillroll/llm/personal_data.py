"""PII detection by bootstrapped contextual extraction, using only built-in Spark functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the *seeds*. The words around each
mention of a seed, or of any other identifier-like value, are its context *patterns*. Patterns and the distinct
values they surround form a bipartite graph, which is scored iteratively:

- a pattern's confidence for a kind is the mean confidence of its values, smoothed towards 0 when support is low;
- a non-seed value inherits the kind and confidence of its best pattern, if that pattern is *trusted*, meaning that
  it meets the confidence threshold.

For example, "call me on" is learned from valid phone numbers and then detects one without a country code, which
in turn can lift another pattern over the threshold in the next round.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    forall,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tillroll.llm.rows import (
    ROW_KEY,
    id_or_zero,
    row_hash,
    write_and_reload,
    with_row_key,
)
from tillroll.operators.skew import join_dimension, salted_join

PLACEHOLDER = "[PERSONAL]"

# Possessive quantifiers and lookbehinds don't change the matches, but keep time linear and the stack flat on long input.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATE = "candidate"
# Matches digit groups, or a word containing a digit, an at sign or an underscore.
_CANDIDATE_REGEX = (
    r"(?<![\w@.+-])(?:\+?\(?\d++(?:[\x20().-]{1,2}\d++(?![\w@]))++"
    r"|(?=[A-Za-z.+-]*+[\d@_])\+?[\w@]++(?:[.+-][\w@]++)*+)"
)
_CONTEXT_CHARS, _PAGE_CHARS = 48, 512
# Smoothing prior: every pattern is scored as if it also matched this many non-PII values.
_PRIOR_COUNT = 2


def with_personal_data(
    docs: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Add ``personal_data``: an array of ``kind``, ``start``, ``end`` and ``confidence``, ordered by start.

    Offsets are in code points, and the end is exclusive. Seeds have confidence 1 and a kind from ``SEED_REGEXES``,
    whose order breaks ties on start. A value discovered by a pattern is flagged wherever it occurs, with a kind
    such as ``contextual_phone``. Null or empty text yields an empty array.
    """
    mentions = write_and_reload(find_mentions(docs))
    seeds = mentions.filter(col("kind") != _CANDIDATE).withColumn(
        "confidence", lit(1.0)
    )
    discovered = bootstrap_identifiers(mentions, rounds, min_confidence).withColumn(
        "kind", concat(lit("contextual_"), "kind")
    )
    contextual = join_dimension(
        mentions.filter(col("kind") == _CANDIDATE).drop("kind"), discovered, "value"
    )

    kind_rank = nullifzero(array_position(lit(list(SEED_REGEXES)), col("kind")))
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(
        collect_list(struct("start", isnull(kind_rank), kind_rank, span))
    )["span"]
    spans_by_doc = (
        seeds.unionByName(contextual).groupBy(ROW_KEY).agg(sorted_spans.alias("spans"))
    )
    other_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "personal_data"
    ]
    spans = coalesce("spans", array()).alias("personal_data")
    return salted_join(with_row_key(docs), spans_by_doc, ROW_KEY, "left").select(
        *other_cols, spans
    )


def mask_personal_data(
    docs: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Replace every span that ``with_personal_data`` detects in ``text`` with ``PLACEHOLDER``.

    Overlapping or adjacent spans share one placeholder. Null text stays null, and other columns are unchanged.
    """
    other_cols = [col(f"`{name}`") for name in docs.columns if name != "text"]
    annotated = with_personal_data(
        docs.select("doc_id", "text", struct(other_cols).alias("others")),
        rounds,
        min_confidence,
    )
    masked = array_join(
        _extract_substrings(_gaps_around_spans(col("personal_data"))), PLACEHOLDER
    )
    text = when(size("personal_data") > 0, masked).otherwise(col("text"))
    return annotated.select(
        [
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each seed and candidate mention: row key, ``kind``, ``value``, ``start``, ``end`` and ``patterns``."""
    texts = docs.filter(col("text").rlike("[0-9@_]"))
    regexes = {**SEED_REGEXES, _CANDIDATE: _CANDIDATE_REGEX}
    exploded = inline_outer(
        concat(*[_extract_matches(kind, regex) for kind, regex in regexes.items()])
    )
    matches = (
        texts.select(id_or_zero(), row_hash(), exploded)
        .filter("kind IS NOT NULL")
        .distinct()
    )
    # Spark's regex extraction returns no offsets, so derive them from a running sum of match and gap lengths.
    running_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    mentions = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window)
    ).filter(_is_valid())
    start = col("end") - length("value")
    return mentions.select(
        *ROW_KEY,
        "kind",
        "value",
        start.alias("start"),
        "end",
        _context_patterns().alias("patterns"),
    )


def bootstrap_identifiers(
    mentions: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Return the non-seed values that match a trusted pattern, as ``value``, ``kind`` and ``confidence``.

    Edges are deduplicated, so duplicate documents add no weight to a pattern.
    """
    edges = write_and_reload(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    degrees = edges.groupBy("pattern").agg((count("*") + _PRIOR_COUNT).alias("degree"))
    # Prune early: most patterns have too few values to reach the threshold even if all of them were seeds.
    eligible = write_and_reload(
        degrees.filter((col("degree") - _PRIOR_COUNT) / col("degree") >= min_confidence)
    )
    graph = write_and_reload(join_dimension(edges, eligible, "pattern"))
    seed_groups = mentions.filter(col("kind") != _CANDIDATE).groupBy("value")
    seeds = known = write_and_reload(
        seed_groups.agg(lit(1.0).alias("confidence"), F.min("kind").alias("kind"))
    )

    best = F.max(struct("confidence", "kind")).alias("best")
    for _ in range(rounds):
        votes = join_dimension(graph, known, "value").groupBy(
            "pattern", "degree", "kind"
        )
        # Sum as decimals so that the result does not depend on row order.
        total = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
        scored = votes.agg((total / col("degree")).alias("confidence")).filter(
            col("confidence") >= min_confidence
        )
        trusted = write_and_reload(
            scored.groupBy("pattern").agg(best).select("pattern", "best.*")
        )
        inferred = join_dimension(graph, trusted, "pattern").select(seeds.columns)
        known = write_and_reload(
            seeds.union(inferred).groupBy("value").agg(best).select("value", "best.*")
        )
        if known.filter("confidence < 1").isEmpty():
            break
    return known.filter("confidence < 1")


def _extract_matches(kind: str, regex: str) -> Column:
    """Return the matches of ``regex`` in order, each with its preceding gap length and surrounding context."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(regex), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Bind the gaps to a lambda argument so that the split is evaluated once per text, not once per match.
    return transform(array(split("text", regex)), build_match_structs)[0]


def _is_valid() -> Column:
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    octet_regex = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.rlike(octet_regex)),
        )
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == _CANDIDATE, length("value") >= 6)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return (
        aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        % 10
        == 0
    )


def _context_patterns() -> Column:
    """Build the available context patterns: one word before, two before, two after, and one on each side."""
    before, after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_last, last = (try_element_at(before, lit(index)) for index in (-2, -1))
    first, second = (try_element_at(after, lit(index)) for index in (1, 2))
    slot, space = lit(" _ "), lit(" ")
    templates = [
        (last, slot),
        (second_last, space, last, slot),
        (slot, first, space, second),
        (last, slot, first),
    ]
    return array_compact(array(*[concat(*template) for template in templates]))


def _gaps_around_spans(spans: Column) -> Column:
    """Return the ranges outside all spans. There is a gap wherever the n-th sorted end precedes the next start."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(spans["start"], length("text"))
    gaps = arrays_zip(starts.alias("start"), ends.alias("end"))
    return F.filter(
        gaps, lambda gap, index: (gap.start < gap.end) | index.isin(0, size(spans))
    )


def _extract_substrings(spans: Column) -> Column:
    """Return the text of each span. Seeking to an offset takes a linear scan, so the text is paged to bound the cost."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            floor(offset / _PAGE_CHARS) for offset in (span.start, span.end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(page_text, span.start % _PAGE_CHARS + 1, span.end - span.start)

    paged = array(regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0))
    return transform(
        paged, lambda pages: transform(spans, lambda span: extract_span(pages, span))
    )[0]
