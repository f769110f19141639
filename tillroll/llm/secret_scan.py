"""Secret scanning with three fixed regexes, plus a zstandard compressibility test for strings in a sensitive context.

Keys are random and therefore incompressible, whereas variable names and placeholders reuse words from the
surrounding code or from code in general. The compressor is primed with an identifier dictionary and the text
around the candidate. The candidate's *novelty* is its compressed size in bytes per character.

A sensitive keyword's context covers the rest of its line, however long, and the first value on the next non-blank
line, after any label or ASCII armour headers. A token prefix or a URL username also starts a context. A context
extends from one candidate to the next as long as only whitespace and punctuation separate them.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, explode_outer
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.edits import spans_to_edits, apply_text_edits
from tillroll.llm.texts import prepare_arrow_batches, text_or_empty

PLACEHOLDER = "[SECRET]"
# A random string compresses to one byte per character, and an identifier made of known words to about half that.
MIN_NOVELTY = 0.9

# Fixed detection rules: kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Keywords that indicate a credential, and the published prefixes of common access tokens.
_SENSITIVE_WORDS = "pass(?:word|wd|phrase)|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie"
_TOKEN_PREFIXES = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|AIza|eyJ"
)
# Words commonly used in code identifiers and documentation placeholders.
_COMMON_IDENTIFIERS = """
    access account api application auth authorization bearer cache changeme client config connection context create
    credentials current data database default encoded environ example factory file from get handler hash header here
    index key length load manager name options password path placeholder private provider public read refresh replace
    request response secret server service session settings signature storage store string token type update user
    value with your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

_PREFILTER_PATTERN = (
    f"(?i:{_SENSITIVE_WORDS})|{_TOKEN_PREFIXES}|://|AKIA|[0-9a-f]{{24}}"
)
# The last line of an ASCII-armoured key may be too short to score alone, so it is merged with the previous line.
_CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_-]{12,}=*(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{1,11}=*(?=(?:\s|\\[nr])++-----END))?"
)
_CHAR_CLASS_TRANSITION = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_ARMOUR_HEADERS = r"(?<=-----)(?:\s++[\w-]+: [^\r\n]*+(?<!-----))+"
_LABEL = r"""\W*+[\w-]++["']? *[:=]"""
_SENSITIVE_CONTEXT = re.compile(
    rf"(?ai)({_SENSITIVE_WORDS})(?:[^\r\n]++|\r(?!\n))*+(?=({_ARMOUR_HEADERS}|{_LABEL}|))"
)
_URL_USER = re.compile(r"(?a)://[^\s/:]+:")
# Separators allowed within one secret: escaped line breaks, short segments between dots, whitespace and punctuation.
_SEGMENT_SEPARATOR = re.compile(r"(?:\\[nr]|\.[\w-]{1,11}(?=\.)|\W)*+")
_CONTEXT_CHARS = 512
# Chunks this short are not entropy coded, so a small alphabet such as hex is not mistaken for repetition.
_STRETCH_CHARS = 32
# Incompressible frames are stored raw, hiding the savings on a short candidate. This padding always compresses.
_FILLER = b"\0\1" * 32
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None = None


def build_identifier_dictionary(docs: DataFrame, size: int = 2000) -> bytes:
    """Build a compression dictionary from common identifiers and the top ``size`` words found near candidates.

    Words are ranked by document frequency. Candidates themselves are excluded, so a frequently leaked key does not
    become compressible.
    """

    @arrow_udf("array<string>")
    def extract_context_words(texts: pa.Array) -> pa.Array:
        contexts = map(_extract_all_contexts, _prefilter_texts(texts))
        return pa.array(
            [list(set(re.findall("[A-Z]?[a-z]{4,24}", text))) for text in contexts],
            pa.list_(pa.string()),
        )

    words = (
        prepare_arrow_batches(docs)
        .select(explode_outer(extract_context_words(text_or_empty())).alias("word"))
        .dropna()
    )
    top_words = words.groupBy("word").count().orderBy(desc("count"), "word").take(size)
    case_variants = [
        f"{word.upper()}_{word.title()}_{word}_" for word in _COMMON_IDENTIFIERS
    ]
    # Put the most common entries last, where back-references are cheapest.
    return " ".join([row.word for row in reversed(top_words)] + case_variants).encode()


def with_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start``, ``end`` and ``novelty``, ordered by start.

    Offsets are in code points, and the end is exclusive. Full matches of ``SECRET_PATTERNS`` are always reported,
    with null novelty. A candidate they do not fully cover is reported as ``novel`` if it reaches ``min_novelty``.
    If ``dictionary`` is omitted, it is built from ``docs``. Null or empty text yields an empty array.
    """
    zstd_dict = build_identifier_dictionary(docs) if dictionary is None else dictionary

    @arrow_udf(from_arrow_type(_SPANS))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(SecretScanner(zstd_dict, min_novelty).scan, _prefilter_texts(texts))
            ),
            _SPANS,
        )

    return prepare_arrow_batches(docs).withColumn(
        "secrets", scan_texts(text_or_empty())
    )


def mask_secrets(
    docs: DataFrame, dictionary: bytes | None = None, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Replace every span that ``with_secrets`` detects in ``text`` with ``PLACEHOLDER``. Null text stays null."""
    zstd_dict = build_identifier_dictionary(docs) if dictionary is None else dictionary

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(zstd_dict, min_novelty)
        return pc.coalesce(
            pa.array(
                [scanner.mask(text) or None for text in _prefilter_texts(texts)],
                texts.type,
            ),
            texts,
        )

    return prepare_arrow_batches(docs).withColumn(
        "text", mask_texts(col("text").cast("string"))
    )


class SecretScanner:
    """Detects and masks secrets in one text at a time."""

    def __init__(self, dictionary: bytes, min_novelty: float):
        self._dictionary = dictionary
        self._min_novelty = min_novelty
        self._parameters = zstandard.ZstdCompressionParameters.from_level(
            7, source_size=len(dictionary), min_match=4
        )

    def scan(self, text: str) -> list[Secret]:
        secrets = [
            Secret(kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        covered = bytearray(len(text))
        for secret in secrets:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        for match in _find_candidates(text):
            if covered.find(0, *match.span()) >= 0:
                novelty = self.novelty(match[0], _extract_context(text, match))
                if novelty >= self._min_novelty:
                    secrets.append(Secret("novel", *match.span(), novelty))
        return sorted(secrets, key=lambda secret: secret.start)

    def mask(self, text: str) -> str:
        return apply_text_edits(
            text,
            spans_to_edits(
                [(secret.start, secret.end) for secret in self.scan(text)], PLACEHOLDER
            ),
        )

    def novelty(self, candidate: str, context: str) -> float:
        zstd_dict = zstandard.ZstdCompressionDict(
            self._dictionary + context.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=self._parameters
        ).compress
        overhead = len(compress(_FILLER + b"\2" + _FILLER)) - 1
        chunks = re.findall(b".{1,%d}" % _STRETCH_CHARS, candidate.encode())
        return sum(
            len(compress(_FILLER + chunk + _FILLER)) - overhead for chunk in chunks
        ) / len(candidate)


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot match any rule with empty strings, in a single vectorized pass."""
    return (
        pc.if_else(pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, "")
        .fill_null("")
        .to_pylist()
    )


def _find_candidates(text: str) -> Iterator[re.Match]:
    """Yield matches that are in a sensitive context and do not look like ordinary words."""
    matches = list(_CANDIDATE.finditer(text))
    if not any(_CHAR_CLASS_TRANSITION.search(match[0]) for match in matches):
        return
    url_password_starts = {user.end() for user in _URL_USER.finditer(text)}
    contexts = deque((m.end(1), m.end(2)) for m in _SENSITIVE_CONTEXT.finditer(text))
    context_end = -1
    for match in matches:
        while contexts and contexts[0][0] <= match.start():
            context_end = _extend_context(text, context_end, contexts.popleft()[1])
        has_mixed_chars = _CHAR_CLASS_TRANSITION.search(match[0])
        in_context = (
            match.start() <= context_end or match.start() in url_password_starts
        )
        if in_context or (has_mixed_chars and re.match(_TOKEN_PREFIXES, match[0])):
            context_end = _extend_context(text, context_end, match.end())
            if has_mixed_chars:
                yield match


def _extend_context(text: str, context_end: int, new_end: int) -> int:
    """Extend the context past ``new_end`` and any separators, and return the last offset a candidate may start at."""
    return (
        _SEGMENT_SEPARATOR.match(text, new_end).end()
        if new_end > context_end
        else context_end
    )


def _extract_all_contexts(text: str) -> str:
    """Concatenate the context of every candidate, also blanking out the other lines and segments of a key."""
    matches = list(_find_candidates(text))
    blanked = apply_text_edits(
        text, [(*match.span(), " " * len(match[0])) for match in matches]
    )
    return " ".join(_extract_context(blanked, match) for match in matches)


def _extract_context(text: str, match: re.Match) -> str:
    """Return the text around a candidate, blanking its other occurrences, even those cut off by the window edge."""
    window_size = _CONTEXT_CHARS + len(match[0])
    blank = " " * len(match[0])
    before = text[max(match.start() - window_size, 0) : match.start()].replace(
        match[0], blank
    )
    after = text[match.end() : match.end() + window_size].replace(match[0], blank)
    return f"{after[:_CONTEXT_CHARS]}\n{before[-_CONTEXT_CHARS:]}"
