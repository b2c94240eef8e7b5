, cat_long AS (
    UNPIVOT (SELECT respondent_id, split, RACE, OCCUPATION, SECTOR, MARR, "UNION", SEX, SOUTH FROM split)
    ON RACE, OCCUPATION, SECTOR, MARR, "UNION", SEX, SOUTH INTO NAME source_column VALUE v
),
col_order AS (
    SELECT * FROM (VALUES ('RACE', 0), ('OCCUPATION', 1), ('SECTOR', 2), ('MARR', 3), ('UNION', 4), ('SEX', 5), ('SOUTH', 6)) c(source_column, o)
),
levels AS (
    SELECT source_column, v AS level,
           count(*) OVER (PARTITION BY source_column) AS k,
           row_number() OVER (PARTITION BY source_column ORDER BY v) AS r
    FROM (SELECT DISTINCT source_column, v FROM cat_long WHERE split = 'train')
),
kept AS (SELECT l.source_column, l.level, c.o, l.r FROM levels l JOIN col_order c USING (source_column) WHERE NOT (l.k = 2 AND l.r = 1))
