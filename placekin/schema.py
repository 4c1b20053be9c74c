"""Grouping keys for observations and schemas of the published tables."""

# Identifies a cell: a single value for one locale.
CELL_KEY = ["indicator_id", "locale", "interval_id", "dimension_id"]
# Identifies a cross-section: the values from all locales that are standardised together.
CROSS_SECTION_KEY = ["indicator_id", "interval_id", "dimension_id"]
# Identifies the subset of a cross-section for one locale class.
CLASS_CROSS_SECTION_KEY = [*CROSS_SECTION_KEY, "locale_class"]
# Identifies one locale's time series for one dimension.
SERIES_KEY = ["indicator_id", "locale", "dimension_id"]
# Groups all values for one indicator and locale.
INDICATOR_LOCALE_KEY = ["indicator_id", "locale"]
# Identifies a panel: the locales of one class that are compared on one indicator.
PANEL_KEY = ["indicator_id", "locale_class"]
# Groups the locales of one class across all indicators.
CLASS_KEY = ["locale_class"]
# Identifies a locale pair within a panel.
PAIR_KEY = ["indicator_id", "locale", "comp_locale"]
# Hash bucket of the indicator. Tables with this column are partitioned by it on disk.
BUCKET_COLUMN = "bucket"

DISTANCES_TABLE = "distances_over_time"
DISTANCE_COLUMNS = ["locale", "comp_locale", "distance", "interval_id", "indicator_id"]

SCORES_TABLE = "weighted_distances"
SCORE_COLUMNS = [
    "locale",
    "comp_locale",
    "adjusted_correlation",
    "compared_intervals",
    "compared_dimensions",
    "weighted_distance",
    "indicator_id",
]

ADJACENCY_TABLE = "adjacency_matrix"
METRICS_TABLE = "metrics"
REJECTS_TABLE = "rejected"
