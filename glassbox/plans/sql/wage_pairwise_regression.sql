, t AS (SELECT EDUCATION, EXPERIENCE, AGE, WAGE FROM split WHERE split = 'train'),
long AS (
    SELECT 'EDUCATION' AS x, 'EXPERIENCE' AS y, EDUCATION AS xv, EXPERIENCE AS yv FROM t
    UNION ALL SELECT 'EDUCATION', 'AGE', EDUCATION, AGE FROM t
    UNION ALL SELECT 'EDUCATION', 'WAGE', EDUCATION, WAGE FROM t
    UNION ALL SELECT 'EXPERIENCE', 'EDUCATION', EXPERIENCE, EDUCATION FROM t
    UNION ALL SELECT 'EXPERIENCE', 'AGE', EXPERIENCE, AGE FROM t
    UNION ALL SELECT 'EXPERIENCE', 'WAGE', EXPERIENCE, WAGE FROM t
    UNION ALL SELECT 'AGE', 'EDUCATION', AGE, EDUCATION FROM t
    UNION ALL SELECT 'AGE', 'EXPERIENCE', AGE, EXPERIENCE FROM t
    UNION ALL SELECT 'AGE', 'WAGE', AGE, WAGE FROM t
    UNION ALL SELECT 'WAGE', 'EDUCATION', WAGE, EDUCATION FROM t
    UNION ALL SELECT 'WAGE', 'EXPERIENCE', WAGE, EXPERIENCE FROM t
    UNION ALL SELECT 'WAGE', 'AGE', WAGE, AGE FROM t
)
SELECT x, y, count(*) AS n, regr_slope(yv, xv) AS slope,
       CASE WHEN regr_slope(yv, xv) IS NULL THEN NULL ELSE regr_intercept(yv, xv) END AS intercept,
       corr(xv, yv) AS corr
FROM long GROUP BY x, y
