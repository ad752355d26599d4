-- Builds the tables anew for the close of every month.
, months AS (
    SELECT DISTINCT date_trunc('month', order_date) AS first_day FROM clean_orders WHERE order_date IS NOT NULL
), closes AS (
    SELECT strftime(first_day, '%Y-%m') AS month, CAST(first_day + INTERVAL 1 MONTH AS TIMESTAMP) AS close FROM months
), known_orders AS (
    SELECT c.month, c.close, o.order_id, max(o.received_at) AS landed
    FROM closes c JOIN clean_orders o ON o.received_at < c.close GROUP BY ALL
), closed_orders AS (
    SELECT DISTINCT k.month, k.close, o.order_id, o.status
    FROM known_orders k JOIN clean_orders o ON o.order_id = k.order_id AND o.received_at = k.landed
    WHERE strftime(o.order_date, '%Y-%m') = k.month
), known_items AS (
    SELECT c.month, i.item_id, max(i.received_at) AS landed
    FROM closes c JOIN clean_items i ON i.received_at < c.close GROUP BY ALL
), closed_lines AS (
    SELECT DISTINCT k.month, i.item_id, i.order_id,
           CAST(CAST(quantity AS DECIMAL(38,0)) * coalesce(unit_price, 0) * (100 - coalesce(discount_percent, 0)) * 0.01 AS DECIMAL(38,6)) AS rev
    FROM known_items k JOIN clean_items i ON i.item_id = k.item_id AND i.received_at = k.landed
), closed AS (
    SELECT o.month, coalesce(sum(l.rev) FILTER (o.status IS DISTINCT FROM 'CANCELLED'), 0) AS revenue
    FROM closed_orders o LEFT JOIN closed_lines l ON l.month = o.month AND l.order_id = o.order_id GROUP BY 1
), late_orders AS (
    SELECT o.order_id FROM O o JOIN closes c ON c.month = strftime(o.order_date, '%Y-%m')
    WHERE NOT EXISTS (SELECT 1 FROM clean_orders v WHERE v.order_id = o.order_id AND v.received_at < c.close)
), today AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month,
           coalesce(sum(rev) FILTER (o.status IS DISTINCT FROM 'CANCELLED'), 0) AS revenue,
           coalesce(sum(rev) FILTER (o.status IS DISTINCT FROM 'CANCELLED' AND o.order_id IN (FROM late_orders)), 0) AS late
    FROM O o LEFT JOIN IR ON IR.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT month, CAST(round(coalesce(c.revenue, 0), 2) AS DECIMAL(38,2)) AS revenue_at_close,
       CAST(round(coalesce(t.late, 0), 2) AS DECIMAL(38,2)) AS late_order_revenue,
       CAST(round(coalesce(t.revenue, 0) - coalesce(c.revenue, 0) - coalesce(t.late, 0), 2) AS DECIMAL(38,2)) AS revision,
       CAST(round(coalesce(t.revenue, 0), 2) AS DECIMAL(38,2)) AS revenue_now
FROM closed c FULL JOIN today t USING (month)
ORDER BY month
