SELECT DISTINCT passenger_id, voyage_id, pclass, sex, embarked,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, CAST(survived AS INTEGER) AS survived
FROM passenger_manifest
