"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tillroll.session import create_small_df

SYLLABLES = {
    "aa": ["ka", "ri", "mo", "tu", "ne", "shi", "ya", "ko"],
    "bb": ["sch", "ung", "ei", "ß", "ber", "lich", "ü", "ach"],
    "cc": ["да", "нет", "ов", "ка", "при", "ли", "ст", "ы"],
}
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row row_hash id_or_zero digest salt content members node root size shared kind value spans start end score
    lang_pred n_tokens cluster shard block bucket count rank draw kept secrets personal_data piece_ids a.b
""".split()

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (5, "one"),
    (6, "ÄPFEL \U0001f600 x\x00y\xa0z w"),
    (7, "äpfel \U0001f600 x\x00y\xa0z w"),
    (7, "another text under the same id, of eleven words in all"),
    (None, "Another text under the same id, of eleven words in all"),
    (None, "no id and no equal"),
    (-8, "12345 67890"),
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples. Omitted fields default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_small_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long")).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ]
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def sorted_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
