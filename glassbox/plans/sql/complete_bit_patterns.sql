-- Pattern sets whose four counts are all positive.
cells AS (
    SELECT * FROM bit_patterns
    WHERE pattern_set IN (SELECT pattern_set FROM bit_patterns GROUP BY pattern_set HAVING min(n_rows) > 0)
)
