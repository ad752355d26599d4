, daily AS (
    SELECT region_code, order_day AS order_date, sum(rev) AS daily
    FROM L WHERE status IS DISTINCT FROM 'CANCELLED'
    GROUP BY 1, 2
)
SELECT region_code, order_date,
       CAST(round(daily, 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(round(sum(daily) OVER (PARTITION BY region_code ORDER BY order_date ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS running_total
FROM daily
ORDER BY region_code NULLS FIRST, order_date NULLS FIRST
