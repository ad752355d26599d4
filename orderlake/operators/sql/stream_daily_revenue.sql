, per_order AS (
    SELECT order_id, sum(rev) AS rev FROM IR GROUP BY 1
)
SELECT CAST(O.order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(coalesce(sum(CASE WHEN O.status IS DISTINCT FROM 'CANCELLED' THEN per_order.rev END), 0), 2) AS DECIMAL(38,2)) AS revenue
FROM O LEFT JOIN per_order ON per_order.order_id = O.order_id
WHERE O.order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
