"""Round values before ranking so that ranks do not depend on floating-point summation order."""

# Decimal places used to compare scores, ratios (including cosines) and distances in kilometres.
SCORE_DECIMALS = 12
RATIO_DECIMALS = 9
KM_DECIMALS = 6


def quantize_sql(value: str, decimals: int = SCORE_DECIMALS) -> str:
    """Build SQL that scales by 10 ** decimals and applies rint; far cheaper than Spark's round."""
    return f"rint(({value}) * 1e{decimals})"
