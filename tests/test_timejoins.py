"""Joins on time against all pairs, and the students of any range of years against exact counts."""

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import functions as F

from veredas.operators.timejoins import join_intervals, latest_before
from veredas.plans import summaries, timelines
from veredas.plans.curation import SchoolDataset


def drawn_dates(rng, n, days=200):
    """Dates, some of them missing or far away."""
    start = dt.date(2023, 1, 1)
    drawn = [start + dt.timedelta(int(d)) for d in rng.integers(0, days, n)]
    return [None if i % 17 == 5 else dt.date(1, 1, 1) if i % 41 == 7 else dt.date(9999, 12, 31) if i % 43 == 8 else d for i, d in enumerate(drawn)]


def test_latest_earlier_row(spark):
    rng = np.random.default_rng(1)
    keys = lambda n: rng.choice(["a", "b", "hot", None], n, p=[.1, .1, .7, .1]).tolist()
    left = [(i, k, d) for i, (k, d) in enumerate(zip(keys(300), drawn_dates(rng, 300)))]
    right = [(k, d, f"r{i % 50}") for i, (k, d) in enumerate(zip(keys(200), drawn_dates(rng, 200)))]
    asked = spark.createDataFrame(left, "id int, k string, day date")
    offered = spark.createDataFrame(right, "k string, made date, name string")
    got = latest_before(asked, offered, "k", "day", "made", ["name"]).collect()
    expected = {i: max(((d, n) for k2, d, n in right if k and day and d and k2 == k and d <= day), default=None) for i, k, day in left}
    assert len(got) == 300 and {r["id"]: r["latest"] and tuple(r["latest"]) for r in got} == expected
    assert latest_before(asked, offered.limit(0), "k", "day", "made", ["name"]).where("latest IS NOT NULL").count() == 0


def test_points_in_intervals(spark):
    rng = np.random.default_rng(2)
    subjects = lambda n: rng.choice(["x", "y", None], n).tolist()
    points = [*zip(range(150), subjects(150), drawn_dates(rng, 150))]
    intervals = [*zip(range(150), subjects(150), drawn_dates(rng, 150), drawn_dates(rng, 150, 400))]
    pairs = join_intervals(
        spark.createDataFrame(points, "p int, s string, day date"), spark.createDataFrame(intervals, "i int, s string, a date, b date"), ["s"], "day", "a", "b"
    )
    expected = sorted((p, i) for p, s, d in points for i, t, a, b in intervals if s and s == t and d and a and b and a <= d <= b)
    assert sorted(map(tuple, pairs.select("p", "i").collect())) == expected and len(expected) > 1000


def test_exams_meet_offerings_by_equal_keys(spark, odd):
    plan = timelines.offering_exam_performance(spark, odd)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_students_of_any_range_of_years(spark, sf01, tmp_path):
    enrolments = SchoolDataset(spark, sf01).curated("matriculas").select("ano", "aluno_id").where("ano IS NOT NULL").distinct().collect()
    students = {}
    for year, student in enrolments:
        students.setdefault(year, set()).add(student)
    expected = {(a, b): len(set().union(*(s for y, s in students.items() if a <= y <= b))) for a, b in combinations_with_replacement(sorted(students), 2)}

    def close(rows):
        got = {(r["de"], r["ate"]): r["alunos_approx"] for r in rows.collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - n) <= max(5, 0.05 * n) for k, n in expected.items())
        return got

    first = close(summaries.approx_distinct_students_by_period(spark, sf01, str(tmp_path / "a")))
    # Years that are added one by one give the same, and so does adding one again.
    table = SchoolDataset(spark, sf01).curated("matriculas")
    summaries.save_student_sketches(table.where("ano <= 2023"), str(tmp_path / "b"))
    for _ in range(2):
        summaries.save_student_sketches(table.where(F.col("ano") > 2023), str(tmp_path / "b"))
    assert close(summaries.distinct_students_by_period(spark, str(tmp_path / "b"))) == first
