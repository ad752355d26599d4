-- Cleaned and current shop tables over the raw views customers, products,
-- shop_orders and order_items, written plainly for DuckDB. Every statement in
-- this folder is appended to this WITH list.
WITH RECURSIVE
parsed_orders AS (
    SELECT
        *,
        regexp_replace(customer_id, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS stripped_customer_id,
        coalesce(
            CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_date, '%d-%m-%Y %H:%M:%S') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y') END
        ) AS parsed_order_date
    FROM shop_orders
),
clean_orders AS (
    SELECT
        order_id,
        CASE WHEN coalesce(stripped_customer_id, '') = '' THEN 'UNKNOWN_CUSTOMER' ELSE stripped_customer_id END AS customer_id,
        parsed_order_date AS order_date,
        status,
        region_code,
        received_at
    FROM parsed_orders
),
item_numbers AS (
    SELECT
        item_id, order_id, product_id, received_at,
        try_cast(regexp_replace(quantity, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DECIMAL(38,10)) AS q_num,
        try_cast(regexp_replace(unit_price, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DECIMAL(38,10)) AS p_num,
        try_cast(regexp_replace(discount_percent, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DECIMAL(38,10)) AS d_num
    FROM order_items
),
clean_items AS (
    SELECT
        item_id, order_id, product_id,
        try_cast(trunc(q_num) AS INTEGER) AS quantity,
        try_cast(p_num AS DECIMAL(12,2)) AS unit_price,
        try_cast(CASE WHEN d_num < 0 THEN 0 WHEN d_num > 100 THEN 100 ELSE d_num END AS DECIMAL(5,2)) AS discount_percent,
        received_at
    FROM item_numbers
),
named_products AS (
    SELECT
        product_id,
        product_name AS raw_product_name,
        array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(coalesce(product_name, ''), '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'),
                '(\p{L}+|\P{L}+)'),
            lambda r: CASE WHEN regexp_matches(r, '\A\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS product_name,
        category,
        subcategory,
        try_cast(try_cast(regexp_replace(cost_price, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) AS cost_price
    FROM products
),
clean_products AS (
    SELECT product_id, product_name, category, subcategory, cost_price FROM named_products
),
clean_customers AS (
    SELECT
        customer_id,
        regexp_replace(customer_name, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS customer_name,
        email,
        CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date,
        customer_type
    FROM customers
    UNION ALL
    SELECT 'UNKNOWN_CUSTOMER', 'Unknown Customer', 'unknown@example.com', DATE '1900-01-01', 'REGULAR'
    WHERE NOT EXISTS (SELECT 1 FROM customers WHERE customer_id = 'UNKNOWN_CUSTOMER')
),
O AS (
    SELECT order_id, customer_id, order_date, status, region_code, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY received_at DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST,
                     order_date DESC NULLS LAST, region_code DESC NULLS LAST) AS rn
        FROM clean_orders)
    WHERE rn = 1
),
I AS (
    SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY item_id
            ORDER BY received_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                     discount_percent DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
        FROM clean_items)
    WHERE rn = 1
),
P AS (
    SELECT product_id, product_name, category, subcategory, cost_price
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST,
                     subcategory ASC NULLS FIRST, cost_price ASC NULLS FIRST) AS rn
        FROM clean_products)
    WHERE rn = 1
),
IR AS (
    SELECT I.*,
           CAST(CAST(quantity AS DECIMAL(38,0)) * coalesce(unit_price, 0)
                * (100 - coalesce(discount_percent, 0)) * 0.01 AS DECIMAL(38,6)) AS rev
    FROM I
),
L AS (
    SELECT IR.item_id, IR.order_id, IR.product_id, IR.quantity, IR.rev,
           O.customer_id, O.order_date, CAST(O.order_date AS DATE) AS order_day,
           O.status, O.region_code
    FROM IR JOIN O ON IR.order_id = O.order_id
)
