"""Text cleaning and row hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the four ASCII separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(column) if isinstance(column, str) else column


def clean_text(column: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null, preserving case and accents."""
    trimmed = F.btrim(as_column(column).cast("string"), F.lit(WHITESPACE_CHARS))
    return F.nullif(trimmed, F.lit(""))


def row_hash(*columns: Column | str, null_text: str = "") -> Column:
    """Return the MD5 hash of the pipe-delimited values, for comparing rows across systems.

    Values are not escaped, so ``("a|b", "c")`` and ``("a", "b|c")`` collide. Change detection
    in this library therefore compares the columns directly.
    """
    string_columns = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_text))
        for column in columns
    ]
    return F.md5(F.concat_ws("|", *string_columns))
