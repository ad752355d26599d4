, days AS (
    SELECT customer_id, registration_date AS day FROM clean_customers
    UNION ALL SELECT customer_id, CAST(order_date AS DATE) FROM clean_orders
), erased AS (
    SELECT customer_id FROM days WHERE customer_id <> 'UNKNOWN_CUSTOMER' GROUP BY 1 HAVING max(day) < DATE '2024-07-01'
)
SELECT order_id, CASE WHEN customer_id IN (FROM erased) THEN 'UNKNOWN_CUSTOMER' ELSE customer_id END AS customer_id,
       order_date, status, region_code, received_at
FROM clean_orders
