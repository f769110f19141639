"""Compact keys and display formats for customer and article ids."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, right, when

from tillroll.functions import ColumnOrName, as_column

KEY_DIGITS = 16


def compact_key(hex_id: ColumnOrName) -> Column:
    """Parse the last 16 hex digits as a two's-complement 64-bit integer; null if the id has no such suffix."""
    suffix = right(as_column(hex_id), lit(KEY_DIGITS))
    signed_decimal = conv(suffix, 16, -10)
    return when(
        suffix.rlike(rf"\A[0-9a-fA-F]{{{KEY_DIGITS}}}\z"), signed_decimal.cast("bigint")
    )


def format_article_id(article_id: ColumnOrName) -> Column:
    """Format an article id with one leading zero, as used on labels and in exports."""
    return concat(lit("0"), as_column(article_id).cast("string"))
