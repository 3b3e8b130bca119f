-- Daily revenue with a rolling mean and sample deviation over the day and up to 29
-- earlier days that have orders, a z score and anomaly labels.
WITH o AS ({clean_orders}),
daily AS (
    SELECT OrderDate AS order_date, sum(TotalAmount) AS revenue,
           count(DISTINCT OrderID) AS orders, count(DISTINCT CustomerID) AS customers,
           count(DISTINCT BookID) AS titles
    FROM o WHERE OrderDate IS NOT NULL GROUP BY OrderDate
),
stats AS (
    SELECT *,
           avg(revenue) OVER w AS rolling_mean, stddev_samp(revenue) OVER w AS rolling_sd
    FROM daily
    WINDOW w AS (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
scored AS (
    SELECT *, CASE WHEN rolling_sd > 0 THEN round((revenue - rolling_mean) / rolling_sd, 3)
                   ELSE 0.0 END AS z
    FROM stats
)
SELECT order_date, revenue, orders, customers, titles, rolling_mean, rolling_sd, z,
       CASE WHEN abs(z) > 3 THEN 'Extreme' WHEN abs(z) > 2 THEN 'Unusual' ELSE 'Normal' END
           AS anomaly,
       CASE WHEN z > 2 THEN 'Spike' WHEN z < -2 THEN 'Drop' ELSE 'Normal' END AS direction,
       CASE WHEN rolling_mean = 0 THEN 0.0
            ELSE round(100 * (revenue - rolling_mean) / rolling_mean, 2) END AS deviation_pct
FROM scored
