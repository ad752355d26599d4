, r AS (
    SELECT
        coalesce((SELECT sum(rev) FROM L WHERE order_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'), 0) AS cur,
        coalesce((SELECT sum(rev) FROM L WHERE order_day BETWEEN DATE '2025-01-29' AND DATE '2025-02-28'), 0) AS prev
)
SELECT CAST(round(cur, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(prev, 2) AS DECIMAL(38,2)) AS previous_revenue,
       CASE WHEN prev <> 0 THEN 100.0 * CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS change_percent
FROM r
