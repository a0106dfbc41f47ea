"""Curated tables merged file by file: what is stored equals curation of all files."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import SCHOOL_TABLES
from veredas.plans import merging
from veredas.plans.cleaning import TABLES
from veredas.plans.curation import CuratedFolder, SchoolDataset


def parts_of(source, target, name, n):
    """Paths and contents of the files that a table arrives in."""
    table = pq.read_table(f"{source}/{name}.parquet")
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    step = table.num_rows // n + 1
    return [(f"{target}/{name}.parquet/part-{i}.parquet", table.slice(i * step, step)) for i in range(n)]


def stored_equals_curated(spark, src, work, names):
    saved, raw = SchoolDataset(spark, CuratedFolder(work)), SchoolDataset(spark, src)
    for name in names:
        got, expected = saved.curated(name), raw.curated(name)
        assert got.columns == expected.columns and got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0


@pytest.fixture
def merge(spark, tmp_path):
    """Merges one source and compares what is stored."""

    def run(source):
        name = TABLES[source][0]
        record = merging.FileRecord(spark, f"{tmp_path}/work/merged_files/{name}")
        merging.merge_source(spark, f"{tmp_path}/src", source, f"{tmp_path}/work/parquet/{name}", record)
        stored_equals_curated(spark, f"{tmp_path}/src", f"{tmp_path}/work", [name])

    return run


def stored_files(tmp_path, name):
    return {f for f in os.listdir(tmp_path / "work" / "parquet" / name) if f.endswith(".parquet")}


def test_all_tables_in_two_batches(spark, odd, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    files = {name: parts_of(odd, src, name, 2) for name in SCHOOL_TABLES}
    for (path, part), _ in files.values():
        pq.write_table(part, path)
    merging.upsert_curated_tables(spark, src, work)
    for _, (path, part) in files.values():
        pq.write_table(part, path)
    counts = {r.table: r.n_rows for r in merging.upsert_curated_tables(spark, src, work).collect()}
    names = [name for name, _, _ in TABLES.values()]
    stored_equals_curated(spark, src, work, names)
    assert counts == {name: SchoolDataset(spark, src).curated(name).count() for name in names}


def test_later_files_only_add(odd, tmp_path, merge):
    files = parts_of(odd, tmp_path / "src", "aprovacoes_vestibular", 3)
    pq.write_table(files[0][1], files[0][0])
    merge("aprovacoes_vestibular")
    before = stored_files(tmp_path, "aprovacoes")
    for path, part in files[1:]:
        pq.write_table(part, path)
        merge("aprovacoes_vestibular")
    after = stored_files(tmp_path, "aprovacoes")
    assert before < after
    merge("aprovacoes_vestibular")
    assert stored_files(tmp_path, "aprovacoes") == after


def test_early_and_replaced_files_are_noticed(odd, tmp_path, merge):
    files = parts_of(odd, tmp_path / "src", "aprovacoes_vestibular", 3)
    for i in (1, 2, 0):
        pq.write_table(files[i][1], files[i][0])
        merge("aprovacoes_vestibular")
    pq.write_table(files[1][1].slice(5, 40), files[1][0])
    merge("aprovacoes_vestibular")
    os.remove(files[2][0])
    pq.write_table(files[1][1], files[1][0])
    with pytest.raises(FileNotFoundError, match="part-2"):
        merge("aprovacoes_vestibular")


def test_a_merge_that_stopped_is_repeated(spark, odd, tmp_path, merge, monkeypatch):
    files = parts_of(odd, tmp_path / "src", "simulados", 3)
    pq.write_table(files[0][1], files[0][0])
    merge("simulados")
    pq.write_table(files[1][1], files[1][0])
    append = merging.append_new_keys

    def stop_midway(spark, rows, key, target):
        append(spark, rows.limit(3), key, target)
        raise KeyboardInterrupt

    monkeypatch.setattr(merging, "append_new_keys", stop_midway)
    with pytest.raises(KeyboardInterrupt):
        merge("simulados")
    monkeypatch.undo()
    pq.write_table(files[2][1], files[2][0])
    merge("simulados")
