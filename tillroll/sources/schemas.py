"""Source schema definitions, validation and enforcement."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions.dates import parse_day


class SourceError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per unit sold. There is no primary key: identical rows represent separate units.
PURCHASES = _build_schema(
    t_dat=DateType(),
    customer_id=StringType(),
    article_id=LongType(),
    price=DoubleType(),
    sales_channel_id=IntegerType(),
)

CUSTOMERS = _build_schema(
    customer_id=StringType(),
    fn=DoubleType(),
    active=DoubleType(),
    club_member_status=StringType(),
    fashion_news_frequency=StringType(),
    age=DoubleType(),
    postal_code=StringType(),
)

ARTICLES = _build_schema(
    article_id=LongType(),
    product_code=LongType(),
    prod_name=StringType(),
    product_type_no=LongType(),
    product_type_name=StringType(),
    product_group_name=StringType(),
    graphical_appearance_no=LongType(),
    graphical_appearance_name=StringType(),
    colour_group_code=LongType(),
    colour_group_name=StringType(),
    perceived_colour_value_id=LongType(),
    perceived_colour_value_name=StringType(),
    perceived_colour_master_id=LongType(),
    perceived_colour_master_name=StringType(),
    department_no=LongType(),
    department_name=StringType(),
    index_code=StringType(),
    index_name=StringType(),
    index_group_no=LongType(),
    index_group_name=StringType(),
    section_no=LongType(),
    section_name=StringType(),
    garment_group_no=LongType(),
    garment_group_name=StringType(),
    detail_desc=StringType(),
)

# One row per raw record of a delivered CSV file. Rows with the same file_name and line_no are duplicates.
DELIVERED_RECORDS = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    exported_at=TimestampType(),
    raw_record=StringType(),
)

SCHEMAS = {
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "purchase_csv": DELIVERED_RECORDS,
    "customer_csv": DELIVERED_RECORDS,
    "article_csv": DELIVERED_RECORDS,
    "pivots": _build_schema(customer_id=StringType(), pivot_date=DateType()),
    "list_prices": _build_schema(article_id=LongType(), list_cents=LongType()),
}


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Fail fast if ``df`` is missing a required column. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SourceError(f"{source} lacks the columns {missing}; it has {df.columns}")


def conform_to_schema(df: DataFrame, source: str) -> DataFrame:
    """Select the columns of ``source`` in schema order and cast them to their declared types.

    Strings in date or numeric columns are parsed. An unparseable value fails the job with an error
    naming the source, column and value, rather than silently becoming null.
    """
    schema = SCHEMAS[source]
    if df.schema == schema:
        return df
    require_columns(df, schema.names, source)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        [
            _cast_field(field, actual_types[field.name], source).alias(field.name)
            for field in schema
        ]
    )


def _cast_field(field: StructField, actual_type: DataType, source: str) -> Column:
    column = col(field.name)
    if actual_type == field.dataType:
        return column
    if actual_type != StringType():
        return column.cast(field.dataType)
    parsed = (
        parse_day(column)
        if field.dataType == DateType()
        else column.try_cast(field.dataType)
    )
    error_message = format_string(
        f"{source} has an unreadable {field.name}: '%s'", column
    )
    return when(column.isNotNull(), coalesce(parsed, raise_error(error_message)))
