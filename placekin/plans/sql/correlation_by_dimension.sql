WITH standardised AS {{zscore}}
SELECT * FROM {{pair_correlations}}
