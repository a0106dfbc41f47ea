"""Streaming landing: files split from a table, processed one per batch with a restart in the
middle, must equal batch curation of the whole table."""

import os
import time

import pyarrow.parquet as pq

from veredas.plans import analytics
from veredas.plans.curation import SchoolDataset
from veredas.streaming import school as S


def split_table(source: str, target_dir: str, name: str, parts: int):
    table = pq.read_table(f"{source}/{name}.parquet")
    os.makedirs(f"{target_dir}/{name}.parquet")
    step = table.num_rows // parts + 1
    return [
        (f"{target_dir}/{name}.parquet/part-{i:03d}.parquet", table.slice(i * step, step))
        for i in range(parts)
    ]


def test_stream_with_restart_equals_batch(spark, odd, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    files = split_table(odd, src, "presencas_aulas", 4)
    for path, part in files[:2]:
        pq.write_table(part, path)
        time.sleep(1.1)
    S.stream_attendance_rate(spark, src, work, max_files_per_trigger=1)
    S.stream_land_attendance(spark, src, f"{work}-landed", max_files_per_trigger=1)
    for path, part in files[2:]:
        pq.write_table(part, path)
        time.sleep(1.1)
    rates = S.stream_attendance_rate(spark, src, work, max_files_per_trigger=1)
    landed = S.stream_land_attendance(spark, src, f"{work}-landed", max_files_per_trigger=1)
    ds = SchoolDataset(spark, src)
    batch = ds.curated("presencas_aulas").select(*landed.columns)
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
    expected = analytics.attendance_rates(ds).select(*rates.columns)
    assert rates.exceptAll(expected).count() == 0 and expected.exceptAll(rates).count() == 0
    # A rerun with nothing new changes nothing.
    again = S.stream_attendance_rate(spark, src, work, max_files_per_trigger=1)
    assert again.exceptAll(rates).count() == 0


def test_old_files_and_reversed_times_change_nothing(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    files = split_table(odd, src, "presencas_aulas", 4)
    for i, (path, part) in enumerate(files[1:]):
        pq.write_table(part, path)
        os.utime(path, (time.time() - i * 3600,) * 2)
    one_by_one, at_once = str(tmp_path / "one"), str(tmp_path / "all")
    S.stream_land_attendance(spark, src, one_by_one, max_files_per_trigger=1)
    path, part = files[0]
    pq.write_table(part, path)
    os.utime(path, (time.time() - 30 * 86400,) * 2)
    expected = SchoolDataset(spark, src).curated("presencas_aulas")
    for landed in (
        S.stream_land_attendance(spark, src, one_by_one, max_files_per_trigger=1),
        S.stream_land_attendance(spark, src, at_once),
    ):
        landed = landed.select(*expected.columns)
        assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_replaced_files_are_read_again(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    files = split_table(odd, src, "presencas_aulas", 3)
    pq.write_table(files[0][1], files[0][0])
    pq.write_table(files[1][1], files[1][0])
    work = [str(tmp_path / "landed"), str(tmp_path / "rates")]
    S.stream_land_attendance(spark, src, work[0])
    S.stream_attendance_rate(spark, src, work[1])
    pq.write_table(files[2][1].slice(3), files[0][0])
    ds = SchoolDataset(spark, src)
    for got, expected in (
        (S.stream_land_attendance(spark, src, work[0]), ds.curated("presencas_aulas")),
        (S.stream_attendance_rate(spark, src, work[1]), analytics.attendance_rates(ds)),
    ):
        got = got.select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_result_means_equal_batch_means(spark, odd):
    got = {r["materia"]: (r["nota_media"], r["provas"]) for r in S.stream_results_by_subject(spark, odd).collect()}
    expected = {r["materia"]: (r["nota_media"], r["provas"]) for r in analytics.subject_performance(spark, odd).collect()}
    assert got == expected
