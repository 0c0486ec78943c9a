"""Weighting functions for user-page edit counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placekin.functions.literals import double


def specificity(doc_freq: str, centre: float, divisor: float) -> Column:
    """Return 1 / `doc_freq` (the user's page count) times a Gaussian that downweights bots."""
    return F.expr(
        f"exp(-pow({doc_freq} - {double(centre)}, 2) / {double(divisor)}) / {doc_freq}"
    )


def bell_weight(
    edit_count: str, doc_freq: str, centre: float, divisor: float
) -> Column:
    """Return a user's log-scaled edit count for a page, multiplied by the user's specificity."""
    return F.log1p(F.expr(edit_count)) * specificity(doc_freq, centre, divisor)


def is_nonzero_weight(weight: str) -> Column:
    """Return whether a weight is nonzero as a 32-bit float. Only such weights link pages."""
    return F.expr(f"float({weight}) != 0")
