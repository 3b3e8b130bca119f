-- Weighted-mean-plus-trend forecast of each channel's monthly revenue: weights 1..n in
-- month order, the least-squares slope on positions 1..n, and constant bounds of 1.96
-- population deviations of the last min(n, 6) months; channels with under 3 months are out.
WITH monthly AS ({channel_monthly_revenue}),
pos AS (
    SELECT Channel, month, revenue,
           row_number() OVER (PARTITION BY Channel ORDER BY month) AS i,
           row_number() OVER (PARTITION BY Channel ORDER BY month DESC) AS back
    FROM monthly
),
stats AS (
    SELECT Channel, count(*) AS n, max(month) AS last_month,
           sum(i * revenue) / sum(i) AS wma, regr_slope(revenue, i) AS slope,
           stddev_pop(CASE WHEN back <= 6 THEN revenue END) AS sd
    FROM pos GROUP BY Channel
)
SELECT Channel, (last_month + to_months(h))::DATE AS forecast_month, h::INTEGER AS months_ahead,
       wma + h * slope AS forecast, wma + h * slope - 1.96 * sd AS lower,
       wma + h * slope + 1.96 * sd AS upper, 'WMA_LinearTrend' AS model
FROM stats, range(1, 7) t(h)
WHERE n >= 3
