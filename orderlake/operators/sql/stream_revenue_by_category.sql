SELECT P.category, CAST(round(sum(L.rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM L JOIN P ON L.product_id = P.product_id
WHERE L.status IS DISTINCT FROM 'CANCELLED'
GROUP BY P.category
ORDER BY total_revenue DESC NULLS LAST, P.category NULLS FIRST
