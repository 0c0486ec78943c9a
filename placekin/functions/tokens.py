"""Tokenise page titles and search queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, ASCII digits and any non-ASCII characters.
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]++"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenize(text: str) -> Column:
    """Return the tokens in order. Only A-Z are lowercased, so accented capitals are preserved."""
    lowercased = f"translate({text}, '{ASCII_UPPERCASE}', '{ASCII_UPPERCASE.lower()}')"
    return F.expr(f"regexp_extract_all({lowercased}, r'{TOKEN_PATTERN}', 0)")
