, design AS (
    SELECT o, r, source_column || '_' || level AS feature, source_column, level FROM kept
    UNION ALL SELECT * FROM (VALUES (7, 1, 'EDUCATION', 'EDUCATION', NULL), (8, 1, 'EXPERIENCE', 'EXPERIENCE', NULL), (9, 1, 'AGE', 'AGE', NULL)) t(o, r, feature, source_column, level)
)
SELECT CAST(row_number() OVER (ORDER BY o, r) - 1 AS INTEGER) AS position, feature, source_column, level FROM design
