WITH years AS (
    SELECT indicator_id, (locale, regexp_replace(dimension_id, '^[^>]*>', '')) AS series,
        split_part(dimension_id, '>', 1) AS study, obs_year, value
    FROM {{yearly_cells}}
    WHERE contains(dimension_id, '>')
), handovers AS (
    SELECT indicator_id, series, study AS new_study, min(obs_year) AS first_year,
        lag(study) OVER (PARTITION BY indicator_id, series ORDER BY min(obs_year), max(obs_year), study) AS old_study
    FROM years
    GROUP BY indicator_id, series, study
), jumps AS (
    SELECT h.*, (later.value - earlier.value) / greatest(later.obs_year - earlier.obs_year, 1) AS change
    FROM handovers h
    JOIN years earlier ON (earlier.indicator_id, earlier.series, earlier.study) = (h.indicator_id, h.series, old_study)
    JOIN years later ON (later.indicator_id, later.series, later.study) = (h.indicator_id, h.series, new_study)
    WHERE earlier.obs_year <= later.obs_year
    QUALIFY row_number() OVER (
        PARTITION BY h.indicator_id, h.series, new_study
        ORDER BY earlier.obs_year <> later.obs_year, later.obs_year, earlier.obs_year DESC
    ) = 1
), steps AS (
    SELECT indicator_id, series, abs(value - lag(value) OVER own) / (obs_year - lag(obs_year) OVER own) AS step
    FROM years
    WINDOW own AS (PARTITION BY indicator_id, series, study ORDER BY obs_year)
)
SELECT indicator_id, old_study, new_study, first_year, count(*) AS n_series, avg(change) AS mean_change,
    CASE WHEN sum(step) > 1e-9 THEN sum(abs(change)) FILTER (step IS NOT NULL) / sum(step) END AS jump_ratio
FROM jumps LEFT JOIN (SELECT indicator_id, series, avg(step) AS step FROM steps GROUP BY ALL) USING (indicator_id, series)
GROUP BY ALL
