-- Valid wage interviews (exact repeats once; positive, non-sentinel WAGE;
-- all ten features present) with the keyed holdout split.
valid AS (
    SELECT DISTINCT * FROM wage_survey
),
ok AS (
    SELECT * FROM valid
    WHERE WAGE IS NOT NULL AND NOT isnan(WAGE) AND WAGE > 0 AND WAGE <> 999.99
      AND EDUCATION IS NOT NULL AND EXPERIENCE IS NOT NULL AND AGE IS NOT NULL
      AND RACE IS NOT NULL AND OCCUPATION IS NOT NULL AND SECTOR IS NOT NULL
      AND MARR IS NOT NULL AND "UNION" IS NOT NULL AND SEX IS NOT NULL AND SOUTH IS NOT NULL
),
hashed AS (
    SELECT *, ('0x' || substr(md5('42:split:' || CAST(respondent_id AS VARCHAR)), 1, 13))::BIGINT AS h FROM ok
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY h, respondent_id) - 1 AS rk, count(*) OVER () AS n_all FROM hashed
),
split AS (
    SELECT * EXCLUDE (h, rk, n_all),
           CASE WHEN rk < ceil(n_all / 4.0) THEN 'test' ELSE 'train' END AS split
    FROM ranked
)
