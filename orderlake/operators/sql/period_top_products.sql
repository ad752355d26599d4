, pr AS (
    SELECT P.product_id, P.product_name, sum(L.rev) AS revenue
    FROM L JOIN P ON L.product_id = P.product_id
    WHERE L.order_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    GROUP BY 1, 2
)
SELECT product_name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue
FROM pr ORDER BY pr.revenue DESC NULLS LAST, product_id LIMIT 3
