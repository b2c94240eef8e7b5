WITH s AS (SELECT DISTINCT run_id, series, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM world_series)
SELECT s.run_id, s.series, s.year, s.value,
       CASE WHEN s.value IS NULL THEN NULL ELSE (s.value - l.lower) / (l.upper - l.lower) END AS scaled
FROM s JOIN series_limits l ON l.series = s.series
