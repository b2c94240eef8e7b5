, lab AS (
    SELECT person_id,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(fnlwgt) THEN NULL ELSE fnlwgt END AS fnlwgt,
           CASE WHEN isnan(education_num) THEN NULL ELSE education_num END AS education_num,
           CASE WHEN isnan(capital_gain) THEN NULL ELSE capital_gain END AS capital_gain,
           CASE WHEN isnan(capital_loss) THEN NULL ELSE capital_loss END AS capital_loss,
           CASE WHEN isnan(hours_per_week) THEN NULL ELSE hours_per_week END AS hours_per_week
    FROM labelled WHERE label IS NOT NULL
),
ranked_lab AS (
    SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:split:' || CAST(person_id AS VARCHAR)), 1, 13))::BIGINT, person_id) - 1 AS rk,
           count(*) OVER () AS n_all
    FROM lab
),
sp AS (SELECT * EXCLUDE (rk, n_all), CASE WHEN rk < ceil(n_all / 4.0) THEN 'test' ELSE 'train' END AS split FROM ranked_lab),
long AS (
    UNPIVOT (SELECT person_id, split, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week FROM sp)
    ON age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week INTO NAME feature VALUE value
),
st AS (
    SELECT feature, avg(value) AS m, CASE WHEN stddev_pop(value) > 0 THEN stddev_pop(value) ELSE 1.0 END AS s
    FROM long WHERE split = 'train' GROUP BY feature
),
everyone AS (
    SELECT sp.person_id, sp.split, f.feature
    FROM sp, (VALUES ('age'), ('fnlwgt'), ('education_num'), ('capital_gain'), ('capital_loss'), ('hours_per_week')) f(feature)
)
SELECT e.person_id, e.feature, e.split, l.value, (l.value - st.m) / st.s AS z
FROM everyone e
LEFT JOIN long l ON l.person_id = e.person_id AND l.feature = e.feature
JOIN st ON st.feature = e.feature
