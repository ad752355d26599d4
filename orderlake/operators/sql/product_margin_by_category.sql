, sold AS (
    SELECT P.category, strftime(L.order_date, '%Y-%m') AS month, L.rev, P.cost_price,
           CAST(L.quantity AS DECIMAL(20,0)) * P.cost_price AS cost
    FROM L JOIN P ON P.product_id = L.product_id
    WHERE L.status IS DISTINCT FROM 'CANCELLED' AND L.quantity IS NOT NULL
), sums AS (
    SELECT category, month, sum(rev) AS revenue, coalesce(sum(rev) FILTER (cost_price IS NULL), 0) AS uncosted,
           coalesce(sum(cost), 0) AS cost
    FROM sold GROUP BY ALL
)
SELECT category, month, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(uncosted, 2) AS DECIMAL(38,2)) AS uncosted_revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(round(revenue - uncosted - cost, 2) AS DECIMAL(38,2)) AS margin,
       CASE WHEN revenue <> uncosted THEN 100.0 * CAST(revenue - uncosted - cost AS DOUBLE) / CAST(revenue - uncosted AS DOUBLE) END AS margin_percent
FROM sums
ORDER BY category NULLS FIRST, month NULLS FIRST
