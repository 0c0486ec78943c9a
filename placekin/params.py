"""Parameters for the published neighbor lists."""

from dataclasses import dataclass

NEAR = "near"
FAR = "far"


@dataclass(frozen=True)
class Params:
    """Tunable parameters; the defaults match the published data set.

    neighbors: length of each page's neighbor list.
    far_km: minimum distance between a page and the entries of its far list.
    bell_centre, bell_divisor: shape of the bell curve over pages per user that downweights bots.
    code_base: ratio between the scores of two consecutive one-byte codes.
    """

    neighbors: int = 20
    far_km: float = 500.0
    bell_centre: float = 2048.0
    bell_divisor: float = 7_000_000.0
    code_base: float = 1.1

    def __post_init__(self) -> None:
        if self.neighbors < 1:
            raise ValueError("neighbors must be at least 1")
        if self.far_km <= 0:
            raise ValueError("far_km must be positive")
        if self.bell_divisor <= 0:
            raise ValueError("bell_divisor must be positive")
        if self.code_base <= 1:
            raise ValueError("code_base must exceed 1")


DEFAULTS = Params()
