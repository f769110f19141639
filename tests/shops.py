"""Small shop datasets for tests. All ids, texts and malformed records are synthetic."""

import datetime as dt
import hashlib
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import ARTICLES, SCHEMAS

ShopData = dict[str, list[tuple]]

LAST_DAY = dt.date(2020, 9, 22)
EXPORTED_AT = dt.datetime(2020, 10, 1, tzinfo=dt.UTC)

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
# Strings that differ only in case, whitespace, punctuation or Unicode form, or that resemble placeholders.
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "N/A",
    "other",
    "Other",
    "Tee-shirt",
    "Tee shirt",
    "tee shirt ",
    "\u00e9",
    "e\u0301",
]
# The first sorts before the second by code point, but after it in UTF-16.
EDGE_CASE_TEXTS += ["\uff21", "\U0001f455", "it's `x`.y"]


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def customer_id(index: int) -> str:
    return hashlib.sha256(str(index).encode()).hexdigest()


def make_article(article_id: int, **values: object) -> tuple:
    """Build an article row from the given values, using constant defaults for the other columns."""
    defaults = {
        field.name: 1 if field.dataType.typeName() == "long" else "plain"
        for field in ARTICLES
    }
    return tuple((defaults | {"article_id": article_id} | values).values())


def csv_record(values: Sequence) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"\r\n') else f
        for f in fields
    )


def make_export_rows(
    file_name: str, records: Sequence[str | None], days_late: int = 0
) -> list[tuple]:
    """Build the rows of one export file, including its header."""
    exported_at = EXPORTED_AT + dt.timedelta(days=days_late)
    return [
        (file_name, line_no, exported_at, record)
        for line_no, record in enumerate(["header", *records], 1)
    ]


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(data_dir: Path, shop: ShopData) -> str:
    """Write every source table as Parquet. Tables missing from ``shop`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, shop.get(name, []))
    return str(data_dir)


def write_csv(data_dir: Path, shop: ShopData, line_terminator: str = "\n") -> str:
    """Write purchases, customers and articles as CSV files with headers."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ("purchases", "customers", "articles"):
        header = [
            {"fn": "FN", "active": "Active"}.get(column, column)
            for column in SCHEMAS[name].names
        ]
        text = "".join(
            csv_record(row) + line_terminator for row in [header, *shop.get(name, [])]
        )
        (data_dir / f"{name}.csv").write_bytes(text.encode())
    return str(data_dir)


def make_shop_with_preferences() -> ShopData:
    """Build a dataset where about 90% of each customer's purchases are in their favourite of five index groups."""
    rng = random.Random(1)
    articles = [
        make_article(
            index,
            index_group_name=f"group {index % 5}",
            perceived_colour_value_name=f"tone {index % 3}",
        )
        for index in range(300)
    ]
    customers = [
        (customer_id(index), None, 1.0, "MEMBER", None, 20.0 + index % 50, "")
        for index in range(500)
    ]
    purchases = []
    for index in range(490):
        for _ in range(30):
            group = index % 5 if rng.random() < 0.9 else rng.randrange(5)
            purchase_date = LAST_DAY - dt.timedelta(days=rng.randrange(60))
            purchases.append(
                (
                    purchase_date,
                    customer_id(index),
                    5 * rng.randrange(60) + group,
                    0.02,
                    1,
                )
            )
    return {"articles": articles, "customers": customers, "purchases": purchases}


def make_edge_case_shop() -> ShopData:
    """Build a dataset with nulls, NaN, infinities, duplicates, ties, edge-case strings, orphan ids,
    hot keys and malformed exports.
    """
    rng = random.Random(2)

    def sample_text(*typical_values: str) -> str | None:
        return rng.choice(typical_values if rng.random() < 0.6 else EDGE_CASE_TEXTS)

    def sample_number(*typical_values: float) -> float | None:
        return rng.choice(typical_values if rng.random() < 0.85 else EDGE_CASE_NUMBERS)

    article_ids = [*range(100_000_001, 100_000_170), 7, 2**40]
    string_columns = [
        field.name for field in ARTICLES if field.dataType.typeName() == "string"
    ]
    articles = [
        make_article(
            key, **{name: sample_text("A", "A", "b", "C d") for name in string_columns}
        )
        for key in article_ids
    ]
    articles += [
        make_article(1, index_group_name="unsold"),
        make_article(2, index_group_name="only a newcomer's"),
    ]
    articles += [make_article(3, index_group_name="only after the cutoff")]

    customer_ids = [customer_id(index) for index in range(40)]
    customer_ids += [
        "0" * 48 + customer_ids[1][-16:],
        customer_ids[2].upper(),
        "f" * 64,
        "8" + "0" * 15,
        "short",
        "",
        "g" * 64,
        "\u00e9" * 20,
    ]
    ages = (16.0, 16.5, 20.0, 21.0, 30.0, 45.0, 70.0, 71.0, 3.0)
    customers = [
        (
            key,
            sample_number(1.0, 2.0),
            sample_number(1.0),
            sample_text("MEMBER", "member"),
            sample_text("NONE", "None", "none"),
            sample_number(*ages),
            "p",
        )
        for key in [*customer_ids[1:-2], "never buys"]
    ] + [(customer_ids[0], None, None, None, None, 40.0, None)]

    prices = [
        cents / 59000
        for cents in (1999, 1899, 1799, 1000, 975, 950, 10, 3, 1000.5, 0.4)
    ] + [0.1, 0.5, -0.2]
    purchases = []
    for _ in range(2400):
        purchase_date = LAST_DAY - dt.timedelta(
            days=rng.choice([rng.randrange(30), rng.randrange(420)])
        )
        buyer_id = customer_ids[0] if rng.random() < 0.33 else rng.choice(customer_ids)
        article_id = (
            article_ids[0]
            if rng.random() < 0.33
            else rng.choice([*article_ids, *[404] * 5])
        )
        purchases += [
            (
                purchase_date,
                buyer_id,
                article_id,
                sample_number(*prices),
                rng.choice([1, 2, 2, 10, None]),
            )
        ] * rng.choice([1, 1, 2])
    purchases += [
        (LAST_DAY, "newcomer", 2, 0.02, -3),
        (LAST_DAY, customer_ids[3], 3, 0.02, 1),
    ]
    purchases += [
        (parse_date("2018-01-05"), "newcomer", 404, None, None),
        (parse_date("2018-02-05"), customer_ids[4], 7, 0.03, 1),
    ]

    return {
        "articles": articles,
        "customers": customers,
        "purchases": purchases,
        "purchase_csv": _make_dirty_exports(
            rng,
            purchases[:120],
            ["2020-02-30", "0000-01-01", "2020-1-05", "1.", "-1", "3"],
        ),
        "customer_csv": _make_dirty_exports(
            rng,
            [*customers, (customer_id(99), *customers[0][1:])],
            ["NaN", "nan", "33"],
        ),
        "article_csv": _make_dirty_exports(
            rng,
            [*articles[:30], make_article(404)],
            ["-5", "9" * 19, 'a\\",\n"' * 5000, "new"],
        ),
    }


def _make_dirty_exports(
    rng: random.Random, rows: list[tuple], edge_case_values: list[str]
) -> list[tuple]:
    """Build three exports of ``rows`` with malformed and duplicate records. Two share an export timestamp."""

    def make_record(row: tuple) -> str | None:
        values = list(row)
        if rng.random() < 0.5:
            values[rng.randrange(len(values))] = rng.choice(
                [*edge_case_values, "", " 1", "\u0661", "1\n", "x,y"]
            )
        record = csv_record(values)
        all_quoted = ",".join(
            '"' + ("" if value is None else str(value)).replace('"', '""') + '"'
            for value in values
        )
        malformed = [
            None,
            "",
            record[:30],
            record + ",",
            record.replace(",", ";"),
            '"' + record,
            record + '"x"',
        ]
        return rng.choice(
            [record, record, all_quoted] if rng.random() < 0.85 else malformed
        )

    files = [
        make_export_rows(name, [make_record(row) for row in rows], days_late)
        for name, days_late in (("c", 0), ("B", 1), ("a", 1))
    ]
    return [*files[0], *files[1], *files[2], *files[0][:9], *files[2][:4]]
