-- Passengers (exact repeats once) with the stratified keyed holdout split:
-- class quotas by largest remainder, first quota rows per class in
-- (keyed hash, passenger_id) order are test.
p AS (
    SELECT DISTINCT passenger_id, CAST(survived AS INTEGER) AS survived, pclass, sex, embarked,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch,
           CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare
    FROM passenger_manifest
),
sizes AS (SELECT survived, count(*) AS nc FROM p GROUP BY survived),
tot AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) / 4.0) AS BIGINT) AS t FROM sizes),
base AS (
    SELECT s.survived, s.nc, (tot.t * s.nc) // tot.n AS q0, (tot.t * s.nc) % tot.n AS rem, tot.t
    FROM sizes s, tot
),
extra AS (
    SELECT survived, q0 + CASE WHEN row_number() OVER (ORDER BY rem DESC, survived) <= t - sum(q0) OVER () THEN 1 ELSE 0 END AS quota
    FROM base
),
ranked AS (
    SELECT p.*,
           row_number() OVER (PARTITION BY p.survived
                              ORDER BY ('0x' || substr(md5('42:stratify:' || CAST(p.passenger_id AS VARCHAR)), 1, 13))::BIGINT,
                                       p.passenger_id) AS rn
    FROM p
),
psplit AS (
    SELECT r.* EXCLUDE (rn), CASE WHEN r.rn <= e.quota THEN 'test' ELSE 'train' END AS split
    FROM ranked r JOIN extra e USING (survived)
)
