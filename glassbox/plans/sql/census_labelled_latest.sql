-- Each person's latest version, its readable label, NaN as NULL.
latest AS (
    SELECT arg_max(c, loaded_at) AS r FROM census_income c GROUP BY person_id
),
trimmed AS (
    SELECT r.*, trim(r.class) AS t FROM latest
),
labelled AS (
    SELECT *, CAST(CASE WHEN (CASE WHEN t LIKE '%.' THEN left(t, length(t) - 1) ELSE t END) = '>50K' THEN 1
                        WHEN (CASE WHEN t LIKE '%.' THEN left(t, length(t) - 1) ELSE t END) = '<=50K' THEN 0 END AS INTEGER) AS label
    FROM trimmed
)
