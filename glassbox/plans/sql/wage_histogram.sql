, t AS (SELECT WAGE FROM split WHERE split = 'train'),
s AS (SELECT min(WAGE) AS lo, max(WAGE) AS hi, count(*) AS total FROM t),
p AS (
    SELECT lo, hi, total,
           CASE WHEN hi = lo THEN 1 ELSE 30 END AS nb,
           CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 30 END AS w
    FROM s
),
c AS (
    SELECT CAST(least(floor((t.WAGE - p.lo) / p.w), p.nb - 1) AS INTEGER) AS bin, count(*) AS n
    FROM t, p GROUP BY 1
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM p, range(0, p.nb) r(b))
SELECT bins.bin,
       p.lo + bins.bin * p.w AS lo,
       CASE WHEN bins.bin = p.nb - 1 THEN (CASE WHEN p.nb = 1 THEN p.lo + p.w ELSE p.hi END)
            ELSE p.lo + (bins.bin + 1) * p.w END AS hi,
       coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (p.total * p.w) AS density
FROM bins CROSS JOIN p LEFT JOIN c ON c.bin = bins.bin
