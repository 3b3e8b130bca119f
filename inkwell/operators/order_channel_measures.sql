-- Order counts, units, revenue, averages and revenue per channel with the online share,
-- per calendar year of the order date (NULL a year of its own).
WITH o AS ({clean_orders})
SELECT year(OrderDate)::INTEGER AS year,
       count(DISTINCT OrderID) AS total_orders,
       sum(Quantity)::BIGINT AS units,
       sum(TotalAmount) AS order_revenue,
       sum(TotalAmount) / NULLIF(count(DISTINCT OrderID), 0) AS avg_order_value,
       avg(Discount) AS avg_discount,
       sum(TotalAmount) / NULLIF(sum(Quantity), 0) AS avg_selling_price,
       sum(TotalAmount) FILTER (WHERE lower(Channel) = 'online') AS online_revenue,
       sum(TotalAmount) FILTER (WHERE lower(Channel) = 'retail') AS retail_revenue,
       sum(TotalAmount) FILTER (WHERE lower(Channel) = 'digital') AS digital_revenue,
       sum(TotalAmount) FILTER (WHERE lower(Channel) = 'international') AS international_revenue,
       sum(TotalAmount) FILTER (WHERE lower(Channel) = 'online')
           / NULLIF(sum(TotalAmount), 0) AS online_share
FROM o
GROUP BY 1
