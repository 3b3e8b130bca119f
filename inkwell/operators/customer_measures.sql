-- Active customers, customers whose first-ever order falls in the month, and revenue per
-- active customer, per order month.
WITH o AS ({clean_orders}),
lines AS (SELECT * FROM o WHERE OrderDate IS NOT NULL AND CustomerID IS NOT NULL),
firsts AS (SELECT CustomerID, date_trunc('month', min(OrderDate))::DATE AS first_month
           FROM lines GROUP BY CustomerID),
monthly AS (
    SELECT date_trunc('month', OrderDate)::DATE AS month_start,
           count(DISTINCT CustomerID) AS active_customers, sum(TotalAmount) AS revenue
    FROM lines GROUP BY 1
)
SELECT m.month_start, m.active_customers,
       coalesce((SELECT count(*) FROM firsts f WHERE f.first_month = m.month_start), 0)
           AS new_customers,
       m.revenue / m.active_customers AS revenue_per_customer
FROM monthly m
