"""Laws the jobs must keep, checked on the small table folders."""

import pytest
from pyspark.sql import functions as F

from aerolake.operators import readings, versions
from aerolake.plans import quality, warehouse
from aerolake.plans import readings as reading_jobs
from aerolake.sources.tables import Tables


def test_daily_average_lies_between_min_and_max(spark, odd):
    clean = readings.clean_readings(Tables(spark, odd).landed_records)
    g = clean.groupBy("measurement_date", "station_number", "formula").agg(
        F.avg("value").alias("a"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    assert g.where((F.col("a") < F.col("lo") - 1e-9) | (F.col("a") > F.col("hi") + 1e-9)).count() == 0


def rounded(df):
    """Averages rounded, since a different partitioning changes the float summation order."""
    return df.withColumn("avg_value", F.round("avg_value", 9))


def test_formula_case_and_padding_do_not_matter(spark, odd):
    landed = Tables(spark, odd).landed_records
    messy = landed.withColumn("formula", F.concat(F.lit("  "), F.lower("formula"), F.lit(" ")))
    a = rounded(reading_jobs.compute_daily_average(landed))
    b = rounded(reading_jobs.compute_daily_average(messy))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_rows_never_count_twice(spark, odd):
    landed = Tables(spark, odd).landed_records
    a = rounded(reading_jobs.compute_daily_average(landed))
    b = rounded(reading_jobs.compute_daily_average(landed.unionByName(landed)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_later_loads_never_change_an_earlier_version(spark, small):
    t = Tables(spark, small)
    mid = versions.middle_snapshots(t.snapshots).select("table_name", "upto_seq")
    before = versions.content(t.warehouse_rows, t.snapshots, mid)
    wh = warehouse.copy_warehouse(spark, small, "later-loads")
    warehouse.load_days(wh, warehouse.load_batch(t.landed_records, t.stations, "2024-11-01", "2024-11-30"),
                        "later", "2024-11-01", "2024-11-30")
    after = versions.content(wh.rows(), wh.snapshots(), mid)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_loading_twice_equals_loading_once(spark, small):
    t = Tables(spark, small)
    wh = warehouse.copy_warehouse(spark, small, "twice")
    b = warehouse.load_batch(t.landed_records, t.stations, "2024-12-01", "2024-12-10")
    e1 = warehouse.load_days(wh, b, "first", "2024-12-01", "2024-12-10")
    once = warehouse.loaded_content(wh, e1).collect()
    e2 = warehouse.load_days(wh, b, "second", "2024-12-01", "2024-12-10")
    twice = warehouse.loaded_content(wh, e2).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    assert {e["operation"] for e in e2.collect()} == {"overwrite"}


def test_approx_distinct_stations(spark, small):
    t = Tables(spark, small)
    est = {r[0]: r[1] for r in quality.approx_distinct_stations_per_day(spark, small).collect()}
    from aerolake.functions.time import local_date
    exact = {r[0]: r[1] for r in t.landed_records.where("value IS NOT NULL AND formula IS NOT NULL")
             .groupBy(local_date("timestamp_measured")).agg(F.count_distinct("station_number")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert est[day] == n if n < 100 else abs(est[day] - n) <= 0.1 * n


def test_approx_quantiles_within_rank_error(spark, odd):
    got = {r["formula"]: r for r in quality.approx_value_quantiles(spark, odd).collect()}
    clean = readings.clean_readings(Tables(spark, odd).landed_records).where("value IS NOT NULL")
    for formula, row in got.items():
        values = sorted(r[0] for r in clean.where(F.col("formula") == formula).select("value").collect())
        n = len(values)
        assert row["n_values"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo <= (q + 0.01) * n and hi + 1 >= (q - 0.01) * n
        assert row["p50"] <= row["p90"] <= row["p99"]


def test_heavy_stations(spark, odd):
    t = Tables(spark, odd)
    n = t.landed_records.count()
    exact = {r[0]: r[1] for r in t.landed_records.groupBy("station_number").count().collect()}
    got = {r[0]: r[1] for r in quality.approx_heavy_stations(spark, odd).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)


@pytest.mark.parametrize("job", ["daily_average", "station_day_coverage", "hourly_average"])
def test_reading_jobs_run_without_python_workers(spark, small, job):
    plan = getattr(reading_jobs, job)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rows_are_sorted_only_after_the_shuffle_by_reading(spark, odd):
    """A sort holds all rows of its task, so none may stand before that shuffle, where rows are widest."""
    clean = readings.clean_readings(Tables(spark, odd).landed_records)
    plan = clean._jdf.queryExecution().sparkPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line or "REPARTITION_BY_COL" in line)
    before = "\n".join(plan[shuffle:])
    assert "ShuffledHashJoin" in before and "SortMergeJoin" not in before
    assert not any("SortAggregate" in line and "max(struct" not in line for line in plan[shuffle:])
