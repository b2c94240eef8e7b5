, c AS (
    SELECT pattern_set,
           sum(n_rows) FILTER (WHERE x0 = 0 AND x1 = 0)::DOUBLE AS n00, max(y) FILTER (WHERE x0 = 0 AND x1 = 0) AS y00,
           sum(n_rows) FILTER (WHERE x0 = 0 AND x1 = 1)::DOUBLE AS n01, max(y) FILTER (WHERE x0 = 0 AND x1 = 1) AS y01,
           sum(n_rows) FILTER (WHERE x0 = 1 AND x1 = 0)::DOUBLE AS n10, max(y) FILTER (WHERE x0 = 1 AND x1 = 0) AS y10,
           sum(n_rows) FILTER (WHERE x0 = 1 AND x1 = 1)::DOUBLE AS n11, max(y) FILTER (WHERE x0 = 1 AND x1 = 1) AS y11
    FROM cells GROUP BY pattern_set
),
v AS (
    SELECT pattern_set, y11,
           (n00 * y00 + n01 * y01 + n10 * y10 + n11 * y11) / (n00 + n01 + n10 + n11) AS v0,
           ((n00 + n10) / (n00 + n01 + n10 + n11)) * y10 + ((n01 + n11) / (n00 + n01 + n10 + n11)) * y11 AS e_x0,
           ((n00 + n01) / (n00 + n01 + n10 + n11)) * y01 + ((n10 + n11) / (n00 + n01 + n10 + n11)) * y11 AS e_x1,
           (n10 * y10 + n11 * y11) / (n10 + n11) AS p_x0
    FROM c
)
SELECT pattern_set, 'exact' AS method, v0 AS base_value,
       0.5 * ((e_x0 - v0) + (y11 - e_x1)) AS phi_x0, 0.5 * ((e_x1 - v0) + (y11 - e_x0)) AS phi_x1, y11 AS prediction
FROM v
UNION ALL
SELECT pattern_set, 'path_x0_root', v0,
       0.5 * ((p_x0 - v0) + (y11 - e_x1)), 0.5 * ((e_x1 - v0) + (y11 - p_x0)), y11
FROM v
