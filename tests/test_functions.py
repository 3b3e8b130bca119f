"""Column helpers on edge cases: title case, flags, dates and safe ratios."""

import datetime as dt

from pyspark.sql import functions as F

from inkwell.functions import parse_iso_date, percent_to_fraction, safe_div, title_case, to_flag


def test_title_case(spark):
    # Made-up values for the case rules.
    vals = ["children's", "e-book", "NON-FICTION", "  padded  ", "éCOLE d'été", "3d print",
            "", None, "o'neil-smith jr."]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["Children'S", "E-Book", "Non-Fiction", "  Padded  ", "École D'Été",
                   "3D Print", "", None, "O'Neil-Smith Jr."]


def test_flags_dates_ratios(spark):
    df = spark.createDataFrame(
        [("yes", "2024-02-29", 15.0, 1.0, 0.0), ("0", "2023-02-29", 0.15, 1.0, None),
         ("junk", "01/02/2024", None, None, 2.0), (None, None, 1.0, 4.0, 2.0)],
        "f string, d string, p double, a double, b double")
    rows = df.select(to_flag("f").alias("f"), parse_iso_date("d").alias("d"),
                     percent_to_fraction("p").alias("p"), safe_div("a", "b").alias("r")).collect()
    assert [r.f for r in rows] == [True, False, True, True]
    assert [r.d for r in rows] == [dt.date(2024, 2, 29), None, None, None]
    assert [r.p for r in rows] == [0.15, 0.15, None, 1.0]
    assert [r.r for r in rows] == [None, None, None, 2.0]
