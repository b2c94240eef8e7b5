WITH lines AS (
    SELECT l_orderkey, CAST(count(*) AS DOUBLE) AS n_lines, sum(l_quantity) AS total_qty, avg(l_discount) AS avg_discount,
           CAST(sum(CAST(l_extendedprice AS DECIMAL(15, 2)) * (1 - CAST(l_discount AS DECIMAL(15, 2)))) AS DOUBLE) AS revenue
    FROM lineitem GROUP BY l_orderkey
)
SELECT l.l_orderkey AS row_id, l.n_lines, l.total_qty, l.avg_discount, c.c_acctbal AS acctbal,
       c.c_mktsegment AS segment, o.o_orderpriority AS priority, o.o_orderstatus AS status,
       CASE WHEN o.o_orderpriority = '1-URGENT' THEN 'yes' ELSE 'no' END AS urgent,
       l.revenue,
       CAST(CASE WHEN l.revenue IS NULL THEN NULL WHEN l.revenue > 300000 THEN 1 ELSE 0 END AS INTEGER) AS is_large,
       CAST(CASE WHEN l.revenue IS NULL THEN NULL WHEN l.revenue < 130000 THEN 0 WHEN l.revenue >= 250000 THEN 2 ELSE 1 END AS INTEGER) AS size_band
FROM lines l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
