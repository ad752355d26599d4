-- The tables as if every row had landed at midnight of its day.
, dropped_orders AS (
    SELECT * REPLACE (date_trunc('day', received_at) AS received_at) FROM clean_orders
), dropped_items AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(38,0)) * coalesce(unit_price, 0) * (100 - coalesce(discount_percent, 0)) * 0.01 AS DECIMAL(38,6)) AS rev
    FROM clean_items
), loaded_orders AS (
    SELECT * FROM dropped_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, region_code DESC NULLS LAST) = 1
), loaded_items AS (
    SELECT * FROM dropped_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY date_trunc('day', received_at) DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_percent DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1
)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.region_code, CAST(o.received_at AS DATE) AS drop_day,
       count(i.item_id) AS line_count, CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS order_value
FROM loaded_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
GROUP BY ALL
