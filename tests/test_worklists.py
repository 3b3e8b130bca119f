"""Reorder list, checked returns and changes between loads, against plain Python. All rows are made up."""

import datetime as dt
import math
import random

from inkwell.operators import worklists

D = dt.date


def test_reorder_list(spark):
    r = random.Random(2)
    some = lambda *values: r.choice(values)
    stock = [(f"I{k}", some(*"ABCDEFGH", None), some("W1", "W2", "W3", None), some(D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1), None),
              some(0, 20, 50, 200, None), some(0, 30, 100, None), some(0, 10, 25), some(1.5, None)) for k in range(90)]
    orders = [(f"O{k}", some(*"ABCDEFGH", None), some("W1", "W2", "W3", None), some(D(2025, 2, 15), D(2025, 3, 2), D(2025, 3, 1), None),
               some(1, 5, None), some("Cancelled", "Shipped", None)) for k in range(300)]
    got = {(x.BookID, x.WarehouseID): tuple(x)[2:] for x in worklists.reorder_list(
        spark.createDataFrame(stock, "InventoryID string, BookID string, WarehouseID string, SnapshotDate date, QuantityAvailable long, "
                                     "ReorderPoint long, ReorderQuantity long, UnitCost double"),
        spark.createDataFrame(orders, "OrderID string, BookID string, WarehouseID string, OrderDate date, Quantity long, OrderStatus string")).collect()}

    last = {}
    for row in sorted((s for s in stock if None not in s[1:4]), key=lambda s: (s[3], s[0])):
        last[row[1], row[2]] = row
    since = {k: sum(o[4] or 0 for o in orders if o[1:3] == k and o[3] and o[3] > s[3] and o[5] != "Cancelled") for k, s in last.items()}
    left = {k: None if s[4] is None else s[4] - since[k] for k, s in last.items()}
    want = {}
    for k, (_, _, _, day, _, point, lot, cost) in last.items():
        if left[k] is None or point is None or left[k] > point:
            continue
        order = None if not lot else next(n * lot for n in range(1, 1000) if left[k] + n * lot > point)
        spare = sum(max(0, left[o] - last[o][5]) for o in last if o[0] == k[0] and o != k and left[o] is not None and last[o][5] is not None)
        want[k] = (day, since[k], left[k], point, order, None if order is None or cost is None else order * cost, spare)
    assert got == want and len(want) > 3


def test_returns_beside_their_orders(spark):
    orders = [("O1", "A", "C1", D(2025, 1, 10), 5, 50.0), ("O2", "B", None, None, 1, 10.0)]
    returns = [("R1", "O1", "A", "C1", D(2025, 1, 20), 3, 30.004, "Approved"), ("R3", "O1", "A", "C1", D(2025, 1, 20), 3, 30.0, "Approved"),
               ("R2", "O1", "A", "C2", D(2025, 1, 20), 9, 900.0, "Rejected"), ("R4", "O1", "X", "C1", D(2025, 1, 1), 1, 1.0, None),
               ("R5", "O2", "B", "C1", None, 1, 10.0, "Approved"), ("R6", "O9", "A", "C1", D(2025, 1, 1), 1, 1.0, "Approved"),
               ("R7", None, "A", "C1", D(2025, 1, 1), 1, 1.0, "Approved"), ("R8", None, None, None, None, None, None, None)]
    got = {r.ReturnID: tuple(r)[2:] for r in worklists.verify_returns(
        spark.createDataFrame(returns, "ReturnID string, OrderID string, BookID string, CustomerID string, ReturnDate date, Quantity long, "
                                       "RefundAmount double, ReturnStatus string"),
        spark.createDataFrame(orders, "OrderID string, BookID string, CustomerID string, OrderDate date, Quantity long, TotalAmount double")).collect()}
    none = (False, None, None, None, None, None, "MISMATCH")
    assert got == {
        "R4": (True, False, True, True, 0, 0.0, "MISMATCH"), "R1": (True, True, True, False, 0, 0.0, "OK"),
        "R2": (True, True, False, False, 0, 0.0, "MISMATCH"), "R3": (True, True, True, False, 2, 11.0, "MISMATCH"),
        "R5": (True, True, None, None, 0, 0.0, "OK"), "R6": none, "R7": none, "R8": none}
