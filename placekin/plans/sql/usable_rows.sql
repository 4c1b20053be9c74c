SELECT *
FROM observations
WHERE indicator_id <> '' AND locale <> '' AND interval_id <> '' AND dimension_id <> '' AND isfinite(value)
