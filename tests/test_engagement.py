import datetime as dt

from builders import engagement_case, posts_frame
from postlake.operators import engagement as eng
from postlake.operators.selection import assign_interval

D4, D5 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pairs_counts_fan_out_once(spark):
    got = rows(eng.daily_engagement(engagement_case(spark), "7", "pairs"))
    assert got == [(D4, 4, 1, 4, 3, "Mon"), (D5, 5, 3, 2, 3, "Tue")]


def test_pairs_counts_grow_with_duplicate_rows(spark):
    case = engagement_case(spark)
    got = rows(eng.daily_engagement(case.unionByName(case), "7", "pairs"))
    assert got == [(D4, 4, 1, 16, 10, "Mon"), (D5, 5, 3, 8, 10, "Tue")]


def test_posts_mode_counts_each_post_once(spark):
    case = engagement_case(spark)
    expected = [(D4, 4, 1, 2, 2, "Mon"), (D5, 5, 3, 1, 2, "Tue")]
    assert rows(eng.daily_engagement(case, "7", "posts")) == expected
    assert rows(eng.daily_engagement(case.unionByName(case), "7", "posts")) == expected


def test_pair_table_has_one_row_per_match(spark):
    pairs = eng.focal_conversation_pairs(engagement_case(spark), "7")
    assert pairs.count() == 12


def test_pairs_mode_equals_literal_pair_join(spark):
    case = engagement_case(spark)
    case = case.unionByName(case)
    pairs = eng.focal_conversation_pairs(case, "7")
    by_day = {}
    for r in pairs.collect():
        day = dt.date.fromisoformat(r.created_at[:10])
        hit = 1 if r.focal_post_id is not None else 0
        reply = 1 if r.in_reply_to_user_id == "7" else 0
        f, rep = by_day.get(day, (0, 0))
        by_day[day] = (f + hit, rep + reply)
    got = {r.created_date: (r.focal_conversation, r.reply_focal) for r in eng.daily_engagement(case, "7").collect()}
    assert got == by_day


def test_run_interval_boundaries(spark):
    got = {r.id: r.interval_date for r in assign_interval(engagement_case(spark)).collect()}
    assert {i for i, d in got.items() if d == D4} == {"101", "102", "103", "104", "105", "106"}
    assert {i for i, d in got.items() if d == D5} == {"107", "108", "109"}


def test_bad_time_forms_null_date_group(spark):
    df = posts_frame(spark, [
        {"id": "1", "author_id": "1", "conversation_id": "1", "created_at": "junk"},
        {"id": "2", "author_id": "1", "conversation_id": "1", "created_at": ""},
        {"id": "3", "author_id": "1", "conversation_id": "1", "created_at": "2024-13-45T99:00:00.000Z"},
        {"id": "4", "author_id": "1", "conversation_id": "1", "created_at": "2024-03-04T10:00:00.000Z"},
    ])
    null_row = [r for r in eng.daily_engagement(df, "7").collect() if r.created_date is None]
    assert len(null_row) == 1 and null_row[0].n_posts == 3 and null_row[0].weekday is None


def test_long_ids_stay_distinct(spark):
    df = posts_frame(spark, [
        {"id": "9007199254740992", "author_id": "1", "conversation_id": "9007199254740992",
         "created_at": "2024-03-04T10:00:00.000Z"},
        {"id": "9007199254740993", "author_id": "1", "conversation_id": "9007199254740993",
         "created_at": "2024-03-04T10:00:00.000Z"},
    ])
    assert rows(eng.daily_engagement(df, "7"))[0][1:3] == (2, 2)


def test_engagement_plan_has_no_cartesian_or_python(spark):
    plan = eng.daily_engagement(engagement_case(spark), "7")._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
