-- Naive forecast of each channel's monthly revenue: the last month's revenue for the six
-- months after the channel's own last month, with bounds at 80% and 120%.
WITH monthly AS ({channel_monthly_revenue}),
last AS (
    SELECT Channel, max(month) AS last_month, arg_max(revenue, month) AS v
    FROM monthly GROUP BY Channel
)
SELECT Channel, (last_month + to_months(h))::DATE AS forecast_month, h::INTEGER AS months_ahead,
       v AS forecast, 0.8 * v AS lower, 1.2 * v AS upper, 'Naive' AS model
FROM last, range(1, 7) t(h)
