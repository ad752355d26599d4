, op AS (
    SELECT DISTINCT order_id, product_id FROM I WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT a.product_id AS src, b.product_id AS dst
    FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
), reach AS (
    SELECT src AS v, dst AS r FROM links
    UNION
    SELECT src, src FROM links
    UNION
    SELECT reach.v, links.dst FROM reach JOIN links ON links.src = reach.r
), comp AS (
    SELECT v AS product_id, min(r) AS component FROM reach GROUP BY 1
)
SELECT product_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM comp
