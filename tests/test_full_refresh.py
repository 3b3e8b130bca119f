"""The whole batch: a stopped run that starts again, a rerun, and missing input."""

import datetime as dt
import pathlib
import shutil
import time

import pytest

from inkwell import jobs

RUN_TIME = dt.datetime(2026, 7, 1, 6, 30)


def written(report):
    return {r.table_name: (r.stage, r.rows, r.status) for r in report.collect()}


def test_a_stopped_run_a_restart_and_a_rerun(spark, data_dir, monkeypatch):
    folder = str(data_dir / "sf0.001")

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "inventory_trend", stop)
        with pytest.raises(Stopped):
            jobs.full_refresh(spark, folder)
    first = written(jobs.full_refresh(spark, folder, run_time=RUN_TIME))
    assert {status for _, _, status in first.values()} == {"written"}
    assert first["clean_orders"][1] == jobs.clean_orders(spark, folder).count()
    assert first["table_health"] == ("check", 23, "written")
    health = jobs.table_health(spark, folder).collect()
    assert {(r.health, r.schema_status) for r in health} == {("OK", "OK")}
    stamps = jobs.current(jobs.forecast_sales, spark, folder).select("generated_at").distinct().collect()
    assert [r.generated_at for r in stamps] == [RUN_TIME]
    assert written(jobs.full_refresh(spark, folder)) == first


def test_missing_input_is_reported(spark, data_dir, tmp_path):
    for name in ("book_orders", "catalog_books"):
        shutil.copy(data_dir / "odd" / f"{name}.parquet", tmp_path)
    report = written(jobs.full_refresh(spark, str(tmp_path)))
    assert report["clean_orders"][2] == report["forecast_sales"][2] == report["co_purchase_affinity"][2] == "written"
    assert report["load_landing_csv"] == ("raw", None, "skipped") and report["clean_payroll"][2] == "skipped"
    found = {r.table_name: r.health for r in jobs.table_health(spark, str(tmp_path)).collect()}
    assert report["table_health"][1] == 23 and found["FactOrders"] == "OK" and found["FactPayroll"] == "MISSING"


def test_finished_stages_leave_no_shuffle_files(spark, data_dir, monkeypatch, tmp_path):
    shutil.copy(data_dir / "odd" / "book_orders.parquet", tmp_path)
    monkeypatch.setattr(jobs, "_stages", lambda: [("curated", "cohort_retention", jobs.cohort_retention)])
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for d in disk.localDirsString() for f in pathlib.Path(d).rglob("shuffle_*.data")}
    before = shuffled()
    assert written(jobs.full_refresh(spark, str(tmp_path)))["cohort_retention"][2] == "written"
    for _ in range(50):  # Spark removes them in the background
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(jobs.SHUFFLE_CLEANUP) == "false"
