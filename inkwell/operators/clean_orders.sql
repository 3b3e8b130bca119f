-- Order lines cleaned: trimmed text (empty is NULL), ISO dates only, title-cased status
-- and channel, amounts NULL or negative read as 0, discounts above 1 read as percentages,
-- and one row per OrderID (the smallest in column order, NULL first).
WITH typed AS (
    SELECT
        NULLIF(trim(OrderID), '') AS OrderID,
        CASE WHEN regexp_matches(trim(OrderDate), '^\d{4}-\d{2}-\d{2}$')
             THEN try_strptime(trim(OrderDate), '%Y-%m-%d')::DATE END AS OrderDate,
        NULLIF(trim(CustomerID), '') AS CustomerID,
        NULLIF(trim(BookID), '') AS BookID,
        CASE WHEN Quantity IS NULL OR Quantity < 0 THEN 0 ELSE Quantity END AS Quantity,
        CASE WHEN UnitPrice IS NULL OR UnitPrice < 0 THEN 0.0 ELSE UnitPrice END AS UnitPrice,
        CASE WHEN (CASE WHEN Discount > 1 THEN Discount / 100.0 ELSE Discount END) IS NULL
               OR (CASE WHEN Discount > 1 THEN Discount / 100.0 ELSE Discount END) < 0 THEN 0.0
             ELSE (CASE WHEN Discount > 1 THEN Discount / 100.0 ELSE Discount END) END AS Discount,
        CASE WHEN TotalAmount IS NULL OR TotalAmount < 0 THEN 0.0 ELSE TotalAmount END
            AS TotalAmount,
        NULLIF(trim(OrderStatus), '') AS s_status,
        CASE WHEN regexp_matches(trim(ShipDate), '^\d{4}-\d{2}-\d{2}$')
             THEN try_strptime(trim(ShipDate), '%Y-%m-%d')::DATE END AS ShipDate,
        CASE WHEN regexp_matches(trim(DeliveryDate), '^\d{4}-\d{2}-\d{2}$')
             THEN try_strptime(trim(DeliveryDate), '%Y-%m-%d')::DATE END AS DeliveryDate,
        NULLIF(trim(WarehouseID), '') AS WarehouseID,
        NULLIF(trim(SalesRepID), '') AS SalesRepID,
        NULLIF(trim(Channel), '') AS s_channel
    FROM book_orders
),
cased AS (
    SELECT *,
        CASE WHEN s_status IS NULL THEN NULL ELSE array_to_string(list_transform(
            generate_series(1, length(s_status)),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(s_status), i - 1, 1), '^\p{L}$')
                      THEN upper(substr(lower(s_status), i, 1))
                      ELSE substr(lower(s_status), i, 1) END), '') END AS OrderStatus,
        CASE WHEN s_channel IS NULL THEN NULL ELSE array_to_string(list_transform(
            generate_series(1, length(s_channel)),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(s_channel), i - 1, 1), '^\p{L}$')
                      THEN upper(substr(lower(s_channel), i, 1))
                      ELSE substr(lower(s_channel), i, 1) END), '') END AS Channel
    FROM typed
),
one_per_order AS (
    SELECT *, row_number() OVER (
        PARTITION BY OrderID
        ORDER BY OrderDate NULLS FIRST, CustomerID NULLS FIRST, BookID NULLS FIRST,
                 Quantity NULLS FIRST, UnitPrice NULLS FIRST, Discount NULLS FIRST,
                 TotalAmount NULLS FIRST, OrderStatus NULLS FIRST, ShipDate NULLS FIRST,
                 DeliveryDate NULLS FIRST, WarehouseID NULLS FIRST, SalesRepID NULLS FIRST,
                 Channel NULLS FIRST) AS rn
    FROM cased
)
SELECT OrderID, OrderDate, CustomerID, BookID, Quantity, UnitPrice, Discount, TotalAmount,
       OrderStatus, ShipDate, DeliveryDate, WarehouseID, SalesRepID, Channel,
       (ShipDate - OrderDate)::INTEGER AS FulfillmentDays,
       (DeliveryDate - ShipDate)::INTEGER AS DeliveryDays,
       (year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate))::INTEGER AS OrderDateKey
FROM one_per_order
WHERE rn = 1
