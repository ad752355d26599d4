SELECT CAST(round(coalesce(sum(rev), 0), 2) AS DECIMAL(38,2)) AS revenue
FROM L WHERE order_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
