, paths AS (
    SELECT pattern_set, y, CAST(n_rows AS DOUBLE) AS w, 0 AS node FROM cells
    UNION ALL SELECT pattern_set, y, CAST(n_rows AS DOUBLE), 1 + x0 FROM cells
    UNION ALL SELECT pattern_set, y, CAST(n_rows AS DOUBLE), 3 + 2 * x0 + x1 FROM cells
),
m AS (SELECT pattern_set, node, sum(w) AS n, sum(w * y) / sum(w) AS value FROM paths GROUP BY 1, 2)
SELECT m.pattern_set, CAST(m.node AS INTEGER) AS node,
       CASE WHEN m.node = 0 THEN 'x0' WHEN m.node <= 2 THEN 'x1' END AS split_feature,
       CAST(m.n AS BIGINT) AS n_rows, m.value,
       sum(p.w * (p.y - m.value) * (p.y - m.value)) / m.n AS impurity
FROM m JOIN paths p USING (pattern_set, node)
GROUP BY m.pattern_set, m.node, m.n, m.value
