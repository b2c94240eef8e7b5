, q AS (
    SELECT OCCUPATION, count(*) AS n,
           quantile_cont(WAGE, 0.25) AS q1, quantile_cont(WAGE, 0.5) AS median, quantile_cont(WAGE, 0.75) AS q3
    FROM ok GROUP BY OCCUPATION
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.OCCUPATION, f.n, f.q1, f.median, f.q3,
       min(ok.WAGE) FILTER (WHERE ok.WAGE >= f.lo_f AND ok.WAGE <= f.hi_f) AS whisker_lo,
       max(ok.WAGE) FILTER (WHERE ok.WAGE >= f.lo_f AND ok.WAGE <= f.hi_f) AS whisker_hi,
       count(*) FILTER (WHERE ok.WAGE < f.lo_f OR ok.WAGE > f.hi_f) AS n_outliers
FROM f JOIN ok USING (OCCUPATION)
GROUP BY f.OCCUPATION, f.n, f.q1, f.median, f.q3
