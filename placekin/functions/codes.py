"""Quantise similarity scores to one-byte codes and pack them with neighbor ids into integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placekin.functions.literals import double

# A packed cell is neighbor * 256 + code in a signed 32-bit integer. Zero means "no neighbor".
NUM_CODES = 256
MAX_PACKED_PAGE = 2**31 // NUM_CODES - 1


def encode_score(score: str, base: float) -> Column:
    """Encode a score on a log scale: 1 (highest) to 255 (lowest), or 0 if too small to publish."""
    negative_log = _negative_log_sql(score, base)
    is_published = f"{score} > 0 and {negative_log} < {NUM_CODES}"
    return F.expr(
        f"smallint(if({is_published}, greatest(floor({negative_log}), 1), 0))"
    )


def edge_code(edge: str, base: float) -> Column:
    """Encode a bin edge, clamping to 255 where `encode_score` would return 0."""
    clamped = (
        f"least(greatest(floor({_negative_log_sql(edge, base)}), 1), {NUM_CODES - 1})"
    )
    return F.expr(f"smallint(if({edge} > 0, {clamped}, {NUM_CODES - 1}))")


def decode_score(code: str, base: float) -> Column:
    """Decode a code to the upper bound of its score range, or 0 for code 0."""
    return F.expr(f"if({code} = 0, 0D, pow({double(base)}, -{code}))")


def pack_cell(neighbor: str, code: str) -> Column:
    """Pack a neighbor id and its code into one integer; return 0 if the code is 0."""
    return F.expr(f"int(if({code} = 0, 0, {neighbor} * {NUM_CODES} + {code}))")


def unpack_neighbor(packed: str) -> Column:
    """Extract the neighbor's page id from a packed cell."""
    return F.expr(f"int({packed} div {NUM_CODES})")


def unpack_code(packed: str) -> Column:
    """Extract the similarity code from a packed cell."""
    return F.expr(f"smallint({packed} % {NUM_CODES})")


def require_packable(max_page_id: int) -> None:
    """Fail fast if the largest page id would overflow a packed cell."""
    if max_page_id > MAX_PACKED_PAGE:
        raise OverflowError(
            f"page {max_page_id} exceeds the packed limit of {MAX_PACKED_PAGE}"
        )


def _negative_log_sql(score: str, base: float) -> str:
    return f"(-ln({score}) / ln({double(base)}))"
