"""Every job runs over the small tables with NULLs, repeated rows and repeated keys, and
cleaned tables keep one row per key."""

import inspect

import pytest

from inkwell import jobs

KEYS = {
    "clean_books": "BookID", "clean_customers": "CustomerID", "clean_employees": "EmployeeID",
    "clean_orders": "OrderID", "clean_ledger": "TransactionID", "clean_budget": "BudgetID",
    "clean_inventory": "InventoryID", "clean_returns": "ReturnID", "clean_payroll": "PayrollID",
    "clean_reviews": "ReviewID", "clean_recruitment": "RequisitionID",
    "clean_accounts": "AccountID", "clean_departments": "DepartmentID",
}

SLOW = {"full_refresh", "promote_curated_tables", "store"}
JOBS = sorted(n for n, f in vars(jobs).items()
              if callable(f) and not n.startswith("_") and n not in SLOW
              and getattr(f, "__module__", "") == "inkwell.jobs"
              and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "odd"))
    df.count()
    if name in KEYS:
        key = KEYS[name]
        assert df.groupBy(key).count().filter("count > 1").count() == 0
