SELECT pattern_set, x0, x1, y, CAST(c AS INTEGER) AS copy
FROM bit_patterns, range(1, n_rows + 1) r(c)
WHERE n_rows > 0
