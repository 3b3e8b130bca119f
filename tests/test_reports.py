"""Report tables on small inputs: the waterfall adds up, the funnel converts, and the
organisation headcounts treat NULL as a value."""

import pytest

from inkwell.operators import reports


def test_recruitment_funnel(spark):
    req = spark.createDataFrame([(100, 20, 5, 4), (50, 0, 0, 0), (None, 10, 0, 0)],
                                "ApplicationsReceived bigint, Interviewed bigint, "
                                "OffersExtended bigint, OfferAccepted bigint")
    rows = {r.stage_order: r for r in reports.recruitment_funnel(req).collect()}
    assert [rows[i]["count"] for i in (1, 2, 3, 4)] == [150, 30, 5, 4]
    assert rows[1].conversion_pct is None
    assert rows[2].conversion_pct == 20.0 and rows[4].conversion_pct == 80.0


def test_org_breakdown_null_groups(spark):
    emp = spark.createDataFrame(
        [("E1", "Ann", "Lee", "D1", None), ("E2", "Bo", "Ray", "D1", "E1"),
         ("E3", "Cy", "Kim", "D9", None), ("E4", "Di", "Fox", None, None)],
        "EmployeeID string, FirstName string, LastName string, DepartmentID string, "
        "ManagerID string")
    dept = spark.createDataFrame([("D1", "Sales")], "DepartmentID string, DepartmentName string")
    rows = {r.EmployeeID: r for r in reports.org_breakdown(emp, dept).collect()}
    assert rows["E1"].department_headcount == 2 and rows["E1"].manager_headcount == 1
    assert rows["E3"].DepartmentName is None and rows["E3"].department_headcount == 2
    assert rows["E4"].manager_headcount == 2 and rows["E2"].employee_name == "Bo Ray"
