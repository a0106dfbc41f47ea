"""Landing of CSV exports: full, partial and sample sets, and curation from what landed."""

import csv

import pytest

from veredas.plans import datasets
from veredas.plans.cleaning import TABLES
from veredas.plans.curation import LandedFolder, SchoolDataset
from veredas.sources.releases import released

# Made-up values that a careless reader changes.
NOTES = ['two\nlines, "quoted"', " spaces ", "", "NA", "a\r\nb", '"', "\\", "null", "é,\t"]


def write_exports(folder, names, notes=NOTES):
    folder.mkdir(exist_ok=True)
    for name in names:
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerows([["id", "note"], *([str(i), note] for i, note in enumerate(notes))])


def test_full_exports_land_as_they_are(spark, tmp_path):
    write_exports(tmp_path / "in", TABLES)
    write_exports(tmp_path / "in", [f"amostra_{name}" for name, _, _ in TABLES.values()], ["x"])
    out = str(tmp_path / "out")
    rows = datasets.land_csv_exports(spark, str(tmp_path / "in"), out).collect()
    assert sorted(map(tuple, rows)) == sorted((name, f"{source}.csv", len(NOTES), 2, 1) for source, (name, _, _) in TABLES.items())
    for name, _, _ in TABLES.values():
        landed = spark.read.parquet(f"{released(spark, out)}/{name}").orderBy("_source_row").collect()
        assert [(r["id"], r["note"]) for r in landed] == [(str(i), note) for i, note in enumerate(NOTES)]


def test_partial_exports_land_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    write_exports(tmp_path / "in", TABLES)
    datasets.land_csv_exports(spark, str(tmp_path / "in"), out)
    before = released(spark, out)
    write_exports(tmp_path / "some", [s for s in TABLES if s != "aulas"] + ["amostra_aulas"])
    with pytest.raises(FileNotFoundError, match=r": aulas\.csv$"):
        datasets.land_csv_exports(spark, str(tmp_path / "some"), out)
    assert released(spark, out) == before
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError, match="amostra_professores.csv"):
        datasets.land_csv_exports(spark, str(tmp_path / "none"), out)


def test_samples_land_without_full_exports(spark, tmp_path):
    write_exports(tmp_path / "in", [f"amostra_{name}" for name, _, _ in TABLES.values()], ["x", ""])
    rows = datasets.land_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r["table"], r["source"], r["n_rows"]) for r in rows} == {(n, f"amostra_{n}.csv", 2) for n, _, _ in TABLES.values()}


def test_landed_exports_are_curated_like_raw_tables(spark, odd, tmp_path):
    from veredas.sources import table_path, write_csv

    for source in TABLES:
        write_csv(spark.read.parquet(table_path(odd, source)), table_path(str(tmp_path / "in"), source, ".csv"))
    datasets.land_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    landed, raw = SchoolDataset(spark, LandedFolder(released(spark, str(tmp_path / "out")))), SchoolDataset(spark, odd)
    for name, _, _ in TABLES.values():
        got, expected = landed.curated(name), raw.curated(name)
        # Keys stay as they are, so a key that was null is empty text now.
        got, expected = (df.na.fill("", [c for c in df.columns if c.endswith("_id")]) for df in (got, expected))
        assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
