-- Looks at every customer in every month of the calendar, active or not.
, spent AS (
    SELECT O.customer_id, CAST(date_trunc('month', O.order_date) AS DATE) AS m, coalesce(sum(IR.rev), 0) AS rev
    FROM O LEFT JOIN IR ON IR.order_id = O.order_id WHERE O.order_date IS NOT NULL GROUP BY ALL
), firsts AS (
    SELECT customer_id, min(m) AS first_month FROM spent GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM spent
), grid AS (
    SELECT c.m, f.first_month, now.rev AS rev, before.rev AS past
    FROM calendar c CROSS JOIN firsts f
    LEFT JOIN spent now ON now.customer_id = f.customer_id AND now.m = c.m
    LEFT JOIN spent before ON before.customer_id = f.customer_id AND before.m = c.m - INTERVAL 1 MONTH
)
SELECT strftime(m, '%Y-%m') AS month,
       CAST(round(coalesce(sum(rev), 0), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(coalesce(sum(past), 0), 2) AS DECIMAL(38,2)) AS previous_revenue,
       CAST(round(coalesce(sum(rev) FILTER (first_month = m), 0), 2) AS DECIMAL(38,2)) AS new_revenue,
       CAST(round(coalesce(sum(rev) FILTER (first_month < m AND past IS NULL), 0), 2) AS DECIMAL(38,2)) AS returned_revenue,
       CAST(round(coalesce(sum(rev - past) FILTER (rev > past), 0), 2) AS DECIMAL(38,2)) AS increase,
       CAST(round(coalesce(sum(rev - past) FILTER (rev < past), 0), 2) AS DECIMAL(38,2)) AS decrease,
       CAST(round(coalesce(-sum(past) FILTER (rev IS NULL), 0), 2) AS DECIMAL(38,2)) AS lost_revenue
FROM grid GROUP BY m
ORDER BY month
