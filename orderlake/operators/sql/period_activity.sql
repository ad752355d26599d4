SELECT CAST(count(*) AS BIGINT) AS total_orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM O WHERE CAST(order_date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
