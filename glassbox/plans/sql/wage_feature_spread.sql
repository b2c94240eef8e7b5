, tr AS (SELECT * FROM cat_long WHERE split = 'train'),
ind AS (
    SELECT kept.source_column || '_' || kept.level AS feature, CASE WHEN tr.v = kept.level THEN 1.0 ELSE 0.0 END AS value
    FROM tr JOIN kept USING (source_column)
),
num AS (
    UNPIVOT (SELECT EDUCATION, EXPERIENCE, AGE FROM split WHERE split = 'train')
    ON EDUCATION, EXPERIENCE, AGE INTO NAME feature VALUE value
)
SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM (SELECT feature, value FROM ind UNION ALL SELECT feature, value FROM num)
GROUP BY feature
