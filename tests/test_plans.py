"""Physical plans: pruning, broadcast joins and no Python in the row path."""

from __future__ import annotations

from tripworks.plans import audits
from tripworks.runs import reports
from tripworks.sources.tables import trip_records
from rows import trip, trips_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_broadcasts_lookups_and_stays_in_the_jvm(spark, small):
    plan = _plan(reports.exact_clean(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_report_reads_only_the_columns_it_needs(spark, small):
    plan = _plan(reports.annual_metrics(spark, small))
    assert "ReadSchema" in plan
    for unused in ("store_and_fwd_flag", "vendor_id", "rate_code_id"):
        assert unused not in plan


def test_reports_combine_before_the_shuffle(spark, small):
    plan = _plan(reports.monthly_zone_revenue(spark, small))
    assert "partial_count" in plan or "partial_sum" in plan


def _plan_only_jobs():
    """Jobs that only plan (no write, fit or stream), from the job catalog."""
    from tripworks.runs import audits, ingest
    from tripworks.runs import reports as report_jobs
    from tripworks.runs.catalog import available_jobs

    modules = {report_jobs.__name__, audits.__name__, ingest.__name__}
    writing = {"quarantine_bad_trips", "ingest_new_files", "resume_stalled_files"}
    return sorted(name for name, fn in available_jobs().items() if fn.__module__ in modules and name not in writing)


def test_no_job_plans_a_cross_join_or_python(spark, small):
    from tripworks.runs.catalog import available_jobs

    jobs = available_jobs()
    names = _plan_only_jobs()
    assert len(names) > 40
    for name in names:
        plan = _plan(jobs[name](spark, small))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, (name, node)


def test_column_profile_counts_values_in_narrow_rows(spark, small):
    # Distinct counts of all columns at once would repeat every row with all its columns.
    assert "Expand" not in _plan(audits.raw_column_profile(trip_records(spark, small)))


def test_column_profile_holds_one_row_per_minute(spark):
    # Made-up trips, one for each second of two minutes.
    times = [f"03/15/2022 02:0{minute}:{second:02d} PM" for minute in (4, 5) for second in range(60)]
    profile = audits.raw_column_profile(trips_frame(spark, [trip(tpep_pickup_datetime=time) for time in times]))
    assert {r.column_name: r.distinct_values for r in profile.collect()}["tpep_pickup_datetime"] == 120
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    last = max((store.executionsList().apply(i).executionId() for i in range(store.executionsList().size())))
    stages = store.execution(last).get().stages().toSeq()
    written = [spark.sparkContext._jsc.sc().statusStore().lastStageAttempt(stages.apply(i)).shuffleWriteRecords() for i in range(stages.size())]
    # Two rows for the pickups and one for each of the other 17 columns, from each of at most four tasks.
    assert max(written) <= 4 * (2 + 17)


def test_column_profile_counts_odd_values_exactly(spark):
    # Made-up damaged times, each different from the others; one of them comes twice.
    times = ["03/15/2022 02:05:00 PM", "03/15/2022 02:05:59 PM", "03/15/2022 02:05:59 AM", "03/15/2022 02:05:59", "03/15/2022 02:05:60 PM", "03/15/2022 02:05:63 PM",
             "03/15/2022 02:05:-- PM", "03/15/2022 02:05: 5 PM", "03/15/2022 02:05:05 PM", "03/15/2022 02:05:05 PM ", "3/15/2022 02:05:05 PM", "", " ", "03/15/2022 02:05:5"]
    rows = [trip(tpep_pickup_datetime=time) for time in [*times, times[1], None, None]]
    rows += [trip(trip_distance=d, vendor_id=v) for d, v in ((float("nan"), None), (float("nan"), -128), (0.0, 127), (-0.0, 0), (None, 0))]
    found = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in audits.raw_column_profile(trips_frame(spark, rows)).collect()}
    assert len(found) == 18
    assert found["tpep_pickup_datetime"] == (22, 2, len(times))
    assert found["trip_distance"] == (22, 1, 3)
    assert found["vendor_id"] == (22, 1, 4)


def test_only_rows_with_a_repeated_hash_are_grouped(spark, small):
    assert "LeftSemi" in _plan(audits.duplicate_trip_records(trip_records(spark, small)))
