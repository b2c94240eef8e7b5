, c AS (
    SELECT pattern_set,
           sum(n_rows) FILTER (WHERE x0 = 0 AND x1 = 0)::DOUBLE AS n00, max(y) FILTER (WHERE x0 = 0 AND x1 = 0) AS y00,
           sum(n_rows) FILTER (WHERE x0 = 0 AND x1 = 1)::DOUBLE AS n01, max(y) FILTER (WHERE x0 = 0 AND x1 = 1) AS y01,
           sum(n_rows) FILTER (WHERE x0 = 1 AND x1 = 0)::DOUBLE AS n10, max(y) FILTER (WHERE x0 = 1 AND x1 = 0) AS y10,
           sum(n_rows) FILTER (WHERE x0 = 1 AND x1 = 1)::DOUBLE AS n11, max(y) FILTER (WHERE x0 = 1 AND x1 = 1) AS y11
    FROM cells GROUP BY pattern_set
),
pts AS (
    SELECT c.*, a AS px0, b AS px1,
           CASE WHEN a = 0 AND b = 0 THEN y00 WHEN a = 0 AND b = 1 THEN y01 WHEN a = 1 AND b = 0 THEN y10 ELSE y11 END AS f,
           (n00 + n01 + n10 + n11) AS n
    FROM c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, b)
),
v AS (
    SELECT pattern_set, px0, px1, f,
           (n00 * y00 + n01 * y01 + n10 * y10 + n11 * y11) / n AS v0,
           ((n00 + n10) / n) * (CASE WHEN px0 = 0 THEN y00 ELSE y10 END) + ((n01 + n11) / n) * (CASE WHEN px0 = 0 THEN y01 ELSE y11 END) AS v_x0,
           ((n00 + n01) / n) * (CASE WHEN px1 = 0 THEN y00 ELSE y01 END) + ((n10 + n11) / n) * (CASE WHEN px1 = 0 THEN y10 ELSE y11 END) AS v_x1
    FROM pts
)
SELECT pattern_set, px0 AS x0, px1 AS x1, v0 AS base_value,
       0.5 * ((v_x0 - v0) + (f - v_x1)) AS phi_x0, 0.5 * ((v_x1 - v0) + (f - v_x0)) AS phi_x1, f AS prediction
FROM v
