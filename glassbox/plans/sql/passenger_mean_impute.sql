, m AS (
    SELECT avg(age) AS age, avg(CAST(sibsp AS DOUBLE)) AS sibsp, avg(CAST(parch AS DOUBLE)) AS parch, avg(fare) AS fare
    FROM psplit WHERE split = 'train'
)
SELECT s.passenger_id, s.split,
       coalesce(s.age, m.age) AS age, coalesce(CAST(s.sibsp AS DOUBLE), m.sibsp) AS sibsp,
       coalesce(CAST(s.parch AS DOUBLE), m.parch) AS parch, coalesce(s.fare, m.fare) AS fare
FROM psplit s, m
