"""Configuration for similarity scoring."""

from dataclasses import dataclass

NATIONAL_LOCALE = "US"
REFERENCE_LOCALE = "US:ST:MN"
PEER_COUNT = 10

# A standard deviation or divisor this small is treated as floating-point noise.
EPSILON = 1e-9
# Scores are sorted at nine decimal places so that floating-point noise cannot break ties.
ORDER_SCALE = 1e9


@dataclass(frozen=True)
class ScoringOptions:
    """Options for computing similarity scores from observations.

    Attributes:
        national_locale: Locale code of the national values, which have no peers and are excluded.
        min_intervals: Two series with fewer shared intervals are treated as uncorrelated.
        row_weighted: Weight each locale by its cell count in the z-score mean and standard deviation.
        skip_empty_overlap: Exclude intervals in which a pair has no shared dimension, instead of
            counting them as distance 0.
        strip_studies: Remove the study ID from dimensions so that a series continues across studies.
    """

    national_locale: str = NATIONAL_LOCALE
    min_intervals: int = 5
    row_weighted: bool = False
    skip_empty_overlap: bool = False
    strip_studies: bool = False

    def __post_init__(self) -> None:
        if self.min_intervals < 2:
            raise ValueError(
                "min_intervals must be at least 2: one point has no correlation"
            )


DEFAULT_SCORING = ScoringOptions()
