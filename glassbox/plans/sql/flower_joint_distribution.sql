WITH f AS (
    SELECT sepal_width_cm AS x, petal_width_cm AS y FROM flower_measurements
    WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm) AND NOT isnan(petal_width_cm)
),
s AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM f),
b AS (
    SELECT CAST(CASE WHEN s.xl = s.xh THEN 0 ELSE least(floor((f.x - s.xl) / ((s.xh - s.xl) / 20)), 19) END AS INTEGER) AS x_bin,
           CAST(CASE WHEN s.yl = s.yh THEN 0 ELSE least(floor((f.y - s.yl) / ((s.yh - s.yl) / 20)), 19) END AS INTEGER) AS y_bin
    FROM f, s
)
SELECT x_bin, y_bin, count(*) AS n FROM b GROUP BY GROUPING SETS ((x_bin, y_bin), (x_bin), (y_bin))
