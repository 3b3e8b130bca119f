-- Per order month, channel and book: distinct orders and customers, units, revenue, mean
-- discount, line value, fulfilment and delivery days, delivered and cancelled lines with
-- their share of the lines, and revenue growth on the previous month of the channel and book.
-- Rounding is half up on the shortest decimal form of each double.
WITH o AS ({clean_orders}),
agg AS (
    SELECT date_trunc('month', OrderDate)::DATE AS month_start, Channel, BookID,
           count(DISTINCT OrderID) AS orders, sum(Quantity) AS quantity,
           sum(TotalAmount) AS revenue, count(DISTINCT CustomerID) AS customers,
           avg(Discount) AS avg_discount, avg(TotalAmount) AS avg_order_value,
           avg(FulfillmentDays) AS avg_fulfillment_days, avg(DeliveryDays) AS avg_delivery_days,
           count(*) FILTER (WHERE OrderStatus = 'Delivered') AS delivered,
           count(*) FILTER (WHERE OrderStatus = 'Cancelled') AS cancelled,
           count(*) AS lines
    FROM o
    WHERE OrderDate IS NOT NULL
    GROUP BY 1, 2, 3
),
prev AS (
    SELECT *, lag(revenue) OVER (PARTITION BY Channel, BookID ORDER BY month_start) AS p
    FROM agg
)
SELECT month_start, Channel, BookID, orders, quantity, revenue, customers, avg_discount,
       avg_order_value, avg_fulfillment_days, avg_delivery_days, delivered, cancelled,
       CASE WHEN lines > 0 THEN round((100.0 * delivered / lines)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE ELSE 0.0 END AS delivered_rate,
       CASE WHEN lines > 0 THEN round((100.0 * cancelled / lines)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE ELSE 0.0 END AS cancel_rate,
       (year(month_start) * 10000 + month(month_start) * 100 + 1)::INTEGER AS date_key,
       CASE WHEN p > 0 THEN round((100.0 * (revenue - p) / p)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE END AS revenue_growth_pct
FROM prev
