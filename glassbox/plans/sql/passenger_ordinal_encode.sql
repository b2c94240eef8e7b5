, pc AS (SELECT pclass AS v, CAST(row_number() OVER (ORDER BY pclass) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT pclass FROM psplit WHERE split = 'train' AND pclass IS NOT NULL)),
sx AS (SELECT sex AS v, CAST(row_number() OVER (ORDER BY sex) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT sex FROM psplit WHERE split = 'train' AND sex IS NOT NULL)),
em AS (SELECT embarked AS v, CAST(row_number() OVER (ORDER BY embarked) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT embarked FROM psplit WHERE split = 'train' AND embarked IS NOT NULL))
SELECT s.passenger_id, s.split,
       CASE WHEN s.pclass IS NULL THEN NULL ELSE coalesce(pc.code, -1.0) END AS pclass_code,
       CASE WHEN s.sex IS NULL THEN NULL ELSE coalesce(sx.code, -1.0) END AS sex_code,
       CASE WHEN s.embarked IS NULL THEN NULL ELSE coalesce(em.code, -1.0) END AS embarked_code
FROM psplit s
LEFT JOIN pc ON pc.v = s.pclass
LEFT JOIN sx ON sx.v = s.sex
LEFT JOIN em ON em.v = s.embarked
