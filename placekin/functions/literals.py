"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable


def double(value: float) -> str:
    """Format a full-precision double literal; Spark SQL would parse a bare 1.5 as a decimal."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    """Format an array<double> literal, with a cast to preserve the type of an empty array."""
    return f"cast(array({', '.join(map(double, values))}) as array<double>)"
