-- Monthly revenue per sales channel over cleaned order lines with an order date.
WITH o AS ({clean_orders})
SELECT Channel, date_trunc('month', OrderDate)::DATE AS month, sum(TotalAmount) AS revenue
FROM o
WHERE OrderDate IS NOT NULL
GROUP BY Channel, date_trunc('month', OrderDate)
