-- Monthly revenue of the five books with the highest revenue over all lines (ties by BookID).
WITH o AS ({clean_orders}),
top AS (
    SELECT BookID FROM o WHERE BookID IS NOT NULL
    GROUP BY BookID ORDER BY sum(TotalAmount) DESC, BookID ASC LIMIT 5
)
SELECT o.BookID, date_trunc('month', o.OrderDate)::DATE AS month_start,
       sum(o.TotalAmount) AS revenue
FROM o JOIN top USING (BookID)
WHERE o.OrderDate IS NOT NULL
GROUP BY 1, 2
