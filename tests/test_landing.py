"""Landed CSV files: records with quoted line breaks, and types found from all values. The files are made up."""

from inkwell.sources import landing

FILES = {
    "in/a.csv": 'Id, Price ,Day,Seen,Flag,Note,Id,\n1,1.5,2024-02-29,2024-01-01 10:00:00,TRUE,"x, ""y""\nz",7,a\n'
                '+2,-3e2,2025-01-01,2024-01-01T23:59:59,false,,007,b\n\n,,,,,,,\n3,4\n 4 ,.5,,,, 5 ,,\n',
    "in/b.CSV": "big,day,mixed,empty,date\n99999999999999999999,2023-02-29,1,,2024-01-01\n1,2023-02-28,x, ,2024-01-01 00:00:00\n",
    "in/none.csv": "only,header\n", "in/skip.json": "{}",
}


def files(spark):
    return spark.createDataFrame(list(FILES.items()), "path string, content string")


def test_records(spark):
    counts = {r.path: (r.table_name, r.rows_read, r.empty_rows, r.corrupt_rows) for r in landing.landed_csv_counts(files(spark)).collect()}
    assert counts == {"in/a.csv": ("a", 3, 2, 1), "in/b.CSV": ("b", 2, 0, 0), "in/none.csv": ("none", 0, 0, 0)}


def test_types_fit_every_value(spark):
    got = {(r.path, r.position): (r.column_name, r.column_type, r.filled) for r in landing.inferred_columns(files(spark)).collect()}
    assert got == {
        ("in/a.csv", 1): ("Id", "bigint", 3), ("in/a.csv", 2): ("Price", "double", 3), ("in/a.csv", 3): ("Day", "date", 2),
        ("in/a.csv", 4): ("Seen", "timestamp", 2), ("in/a.csv", 5): ("Flag", "boolean", 2), ("in/a.csv", 6): ("Note", "string", 2),
        ("in/a.csv", 7): ("Id", "bigint", 2), ("in/a.csv", 8): ("", "string", 2),
        ("in/b.CSV", 1): ("big", "double", 2), ("in/b.CSV", 2): ("day", "string", 2), ("in/b.CSV", 3): ("mixed", "string", 2),
        ("in/b.CSV", 4): ("empty", "string", 0), ("in/b.CSV", 5): ("date", "string", 2),
        ("in/none.csv", 1): ("only", "string", 0), ("in/none.csv", 2): ("header", "string", 0)}


def test_typed_table_keeps_every_filled_value(spark):
    records = landing.csv_records(files(spark))
    columns = [tuple(r) for r in landing.inferred_columns(files(spark)).filter("path = 'in/a.csv'").select(
        "position", "column_name", "column_type").collect()]
    table = landing.inferred_table(records, "in/a.csv", columns)
    assert table.columns == ["Id", "Price", "Day", "Seen", "Flag", "Note", "Id_7", "column_8"]
    rows = table.orderBy("Id").collect()
    assert [r.Id for r in rows] == [1, 2, 4] and [r.Price for r in rows] == [1.5, -300.0, 0.5]
    assert rows[0].Note == 'x, "y"\nz' and rows[2].Day is None and [r.Id_7 for r in rows] == [7, 7, None]
