SELECT indicator_id, locale, dimension_id, obs_year + 1 AS gap_start, lead(obs_year) OVER series - 1 AS gap_end,
    lead(obs_year) OVER series - obs_year - 1 AS n_years, value AS value_before, lead(value) OVER series AS value_after
FROM {{yearly_cells}}
WINDOW series AS (PARTITION BY indicator_id, locale, dimension_id ORDER BY obs_year)
QUALIFY n_years > 0
