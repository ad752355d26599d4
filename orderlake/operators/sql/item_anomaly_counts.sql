SELECT
    CAST(count(*) FILTER (WHERE q_num < 0) AS BIGINT) AS negative_qty,
    CAST(count(*) FILTER (WHERE q_num = 0) AS BIGINT) AS zero_qty,
    CAST(count(*) FILTER (WHERE d_num > 100) AS BIGINT) AS over_discount
FROM item_numbers
