-- Monthly revenue per channel with its position in the channel's months, the previous
-- month's revenue, three-month simple and weighted moving averages, month-on-month growth
-- and its three-month mean, and the month's share of the calendar year times twelve.
-- Rounding is half up on the shortest decimal form of each double.
WITH o AS ({clean_orders}),
m AS (
    SELECT date_trunc('month', OrderDate)::DATE AS month_start, Channel,
           sum(TotalAmount) AS revenue, count(*) AS orders,
           count(DISTINCT CustomerID) AS customers
    FROM o
    WHERE OrderDate IS NOT NULL
    GROUP BY 1, 2
),
w AS (
    SELECT *,
           row_number() OVER ch AS month_idx,
           count(*) OVER (PARTITION BY Channel) AS total_months,
           lag(revenue, 1) OVER ch AS prev_revenue,
           lag(revenue, 2) OVER ch AS prev2,
           avg(revenue) OVER (ch ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sma_3,
           sum(revenue) OVER (PARTITION BY Channel, year(month_start)) AS year_total
    FROM m
    WINDOW ch AS (PARTITION BY Channel ORDER BY month_start)
),
g AS (
    SELECT *,
           CASE WHEN prev_revenue > 0 THEN (revenue - prev_revenue) / prev_revenue ELSE 0.0 END
               AS mom_growth
    FROM w
)
SELECT month_start, Channel, revenue, orders, customers, month_idx::INTEGER AS month_idx,
       total_months::INTEGER AS total_months, prev_revenue, sma_3,
       CASE WHEN prev2 IS NOT NULL
            THEN round(((3 * revenue + 2 * prev_revenue + prev2) / 6.0)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE
            ELSE revenue END
           AS wma_3,
       mom_growth,
       avg(mom_growth) OVER (PARTITION BY Channel ORDER BY month_start
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_growth_3,
       CASE WHEN year_total > 0 THEN round((12.0 * revenue / year_total)::VARCHAR::DECIMAL(38, 9), 3)::DOUBLE ELSE 1.0 END
           AS seasonality
FROM g
