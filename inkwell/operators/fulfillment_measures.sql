-- Average ship and delivery days from the order date, and the share of lines delivered
-- within 7 days (a line not yet delivered counts as on time), per order month.
WITH o AS ({clean_orders})
SELECT date_trunc('month', OrderDate)::DATE AS month_start,
       avg(ShipDate - OrderDate)::DOUBLE AS avg_ship_days,
       avg(DeliveryDate - OrderDate)::DOUBLE AS avg_delivery_days,
       (count(*) FILTER (WHERE DeliveryDate IS NULL OR DeliveryDate - OrderDate <= 7))::DOUBLE
           / count(*) AS on_time_rate
FROM o
WHERE OrderDate IS NOT NULL
GROUP BY 1
