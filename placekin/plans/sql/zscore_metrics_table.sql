SELECT zscore, locale AS location_ref, dimension_id AS dimension, indicator_id FROM {{zscore}}
