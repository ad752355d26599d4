-- A version starts a period unless the order was in the same state just before.
, landed AS (
    SELECT DISTINCT order_id, received_at, customer_id, order_date, status, region_code FROM clean_orders
), starts AS (
    SELECT l.* FROM landed l
    WHERE NOT EXISTS (
        SELECT 1 FROM landed p
        WHERE p.order_id = l.order_id AND p.received_at < l.received_at
          AND p.customer_id IS NOT DISTINCT FROM l.customer_id AND p.order_date IS NOT DISTINCT FROM l.order_date
          AND p.status IS NOT DISTINCT FROM l.status AND p.region_code IS NOT DISTINCT FROM l.region_code
          AND NOT EXISTS (
              SELECT 1 FROM landed b
              WHERE b.order_id = l.order_id AND b.received_at > p.received_at AND b.received_at < l.received_at))
)
SELECT s.order_id, 1 + count(e.order_id) AS version, s.customer_id, s.order_date, s.status, s.region_code, s.received_at AS valid_from,
       (SELECT min(n.received_at) FROM starts n WHERE n.order_id = s.order_id AND n.received_at > s.received_at) AS valid_to,
       NOT EXISTS (SELECT 1 FROM starts n WHERE n.order_id = s.order_id AND n.received_at > s.received_at) AS is_current
FROM starts s LEFT JOIN starts e ON e.order_id = s.order_id AND e.received_at < s.received_at
GROUP BY ALL
