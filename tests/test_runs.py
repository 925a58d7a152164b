import datetime as dt

from postlake.operators import runs

UTC = dt.timezone.utc


def load_runs(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, query string, interval_start timestamp, "
                                       "interval_end timestamp, run_type string, state string, try_number int, "
                                       "started_at timestamp, ended_at timestamp")


def at(day, hour=9, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_catch_up_window_and_boundaries(spark):
    # Made-up terms: 'Acme' is tracked, 'acme' is a different term.
    watchlist = spark.createDataFrame([("Acme", "7")], "query string, focal_account_id string")
    runs_df = load_runs(spark, [
        (1, "Acme", at(4), at(5), "scheduled", "success", 1, at(5, 9, 1), at(5, 9, 5)),
        (2, "Acme", at(5), at(6), "scheduled", "failed", 1, at(6, 9, 1), at(6, 9, 2)),
        (3, "acme", at(6), at(7), "scheduled", "success", 1, at(7, 9, 1), at(7, 9, 2)),
    ])
    # As of exactly 09:00 on the 10th: the interval labelled the 9th has just ended.
    got = runs.missing_intervals(watchlist, runs_df, at(10)).collect()
    labels = sorted(r.interval_date for r in got)
    assert labels == [dt.date(2024, 3, d) for d in (3, 5, 6, 7, 8, 9)]
    assert runs.last_complete_label(at(10, 8, 59)) == dt.date(2024, 3, 8)
    row = [r for r in got if r.interval_date == dt.date(2024, 3, 9)][0]
    assert row.interval_start.replace(tzinfo=None) == dt.datetime(2024, 3, 9, 9)


def test_rerun_plan_takes_queued_attempt_as_latest(spark):
    runs_df = load_runs(spark, [
        (1, "Acme", at(4), at(5), "scheduled", "failed", 1, at(5, 9, 1), at(5, 9, 2)),
        (2, "Acme", at(4), at(5), "manual", "queued", 2, None, None),
        (3, "Acme", at(5), at(6), "scheduled", "failed", 1, at(6, 9, 1), at(6, 9, 2)),
        (4, "Acme", at(5), at(6), "manual", "success", 2, at(6, 10), at(6, 10, 5)),
        (5, "Acme", at(6), at(7), "scheduled", "running", 1, at(7, 9, 1), None),
        (6, "Acme", at(6), at(7), "scheduled", "failed", 2, at(7, 9, 1), at(7, 9, 3)),
    ])
    got = {r.interval_start.day: (r.n_attempts, r.last_state, r.last_run_id)
           for r in runs.rerun_plan(runs_df).collect()}
    assert got == {4: (2, "queued", 2), 6: (2, "failed", 6)}


def test_sla_report_delays(spark):
    runs_df = load_runs(spark, [
        (1, "Acme", at(4), at(5), "scheduled", "success", 1, at(5, 9, 1), at(5, 9, 30)),
        (2, "Acme", at(4), at(5), "manual", "success", 2, at(5, 11), at(5, 11, 10)),
        (3, "Acme", at(5), at(6), "scheduled", "failed", 1, at(6, 9, 1), at(6, 9, 2)),
    ])
    r = runs.run_sla_report(runs_df).collect()[0]
    assert (r.n_intervals, r.n_success_intervals, r.n_failed_runs) == (2, 1, 1)
    assert r.max_delay_s == 30 * 60 and r.mean_delay_s == 1800.0
