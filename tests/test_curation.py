"""Curation against pandas brute force on the small and odd tables."""

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from veredas.plans import analytics, curation, datasets
from veredas.plans.cleaning import TABLES
from veredas.plans.curation import SchoolDataset
from veredas.sources import write_csv
from veredas.sources.raw import read_csv_text


@pytest.mark.parametrize("source", sorted(TABLES))
def test_first_row_per_key_in_file_order(spark, odd, source):
    curated_name, key, _ = TABLES[source]
    raw = pd.read_parquet(f"{odd}/{source}.parquet")
    if source == "aprovacoes_vestibular":
        raw = raw[~raw["chamada"].fillna("").str.match(r"(?i)\W*cadastro\s+duplicado\W*$")]
    expected = raw.drop_duplicates(subset=[key], keep="first")
    got = SchoolDataset(spark, odd).curated(curated_name).select(key).toPandas()
    assert sorted(got[key].fillna("<null>")) == sorted(expected[key].fillna("<null>"))


def test_dedup_does_not_depend_on_partitioning(spark, sf001):
    a = curation.dedup_keep_first(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = curation.dedup_keep_first(spark, sf001)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_curated_keys_unique_and_audit_complete(spark, odd):
    ds = SchoolDataset(spark, odd)
    for source, (name, key, _) in TABLES.items():
        df = ds.curated(name)
        assert df.count() == df.select(key).distinct().count()
    audit = curation.cleaning_audit(spark, odd).collect()
    assert len(audit) == 16 and all(r.n_rows >= 0 for r in audit)


def test_validation_reports_without_raising(spark, odd):
    failures = datasets.validate_dataset(spark, odd).collect()
    checks = {r.check for r in failures}
    assert checks <= {"present", "type", "not_null", "unique", "range", "in_set"}
    assert all(r.check != "unique" for r in failures)


def test_inconsistent_results_brute_force(spark, odd):
    ds = SchoolDataset(spark, odd)
    results = ds.cleaned("resultados_simulados").toPandas()
    exams = ds.deduplicated("simulados").toPandas()[["simulado_id", "total_questoes", "tempo_limite_min"]]
    m = results.merge(exams, on="simulado_id")
    over_q = (m["acertos"] > m["total_questoes"]).fillna(False)
    over_t = (m["tempo_finalizacao_min"] > m["tempo_limite_min"]).fillna(False)
    expected = int((over_q | over_t).sum())
    assert curation.inconsistent_results(spark, odd).count() == expected


def test_curate_dataset_writes_parquet_and_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "curated")
    summary = {r.table: r for r in datasets.curate_dataset(spark, sf001, out).collect()}
    assert len(summary) == 9
    back = spark.read.option("header", True).csv(f"{out}/csv/matriculas")
    assert back.count() == summary["matriculas"].n_rows
    assert spark.read.parquet(f"{out}/audit").count() == 16


def test_completeness_against_a_manifest(spark, sf001):
    manifest = spark.createDataFrame(
        [("professores", 1), ("estudantes", 10**9)], "table string, declared_rows long"
    )
    rows = {r.table: r.status for r in datasets.profile_completeness(spark, sf001, manifest).collect()}
    assert rows["professores"] == "complete" and rows["estudantes"] == "truncated"
    assert rows["aulas"] == "undeclared"


def test_csv_text_scan_keeps_blanks_as_text(spark, tmp_path):
    from veredas.sources.raw import ORDER_COL, read_csv_text

    path = tmp_path / "t.csv"
    # Made-up rows: a blank field, a quoted comma and a repeated id.
    path.write_text('id,v\n1,\n2,"a,b"\n1,x\n', encoding="utf-8")
    df = read_csv_text(spark, str(path))
    rows = [tuple(r) for r in df.orderBy(ORDER_COL).select("id", "v").collect()]
    assert rows == [("1", ""), ("2", "a,b"), ("1", "x")]


def test_teacher_name_mismatches_brute_force(spark, odd):

    ds = SchoolDataset(spark, odd)
    teachers = ds.deduplicated("professores").select("professor_id", "nome_professor").toPandas()
    got = {r.table: r.n_mismatches for r in curation.teacher_name_mismatches(spark, odd).collect()}
    for name in ("ofertas_curso", "simulados"):
        fact = ds.deduplicated(name).select(
            "professor_id", curation.title_case("professor_nome_informado").alias("typed")
        ).toPandas()
        m = fact.merge(teachers, on="professor_id")
        assert got[name] == int((m["typed"] != m["nome_professor"]).sum())


def test_landing_fails_naming_missing_sources(spark, sf001, tmp_path):
    import shutil

    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ("professores", "estudantes"):
        shutil.copyfile(f"{sf001}/{name}.parquet", partial / f"{name}.parquet")
    with pytest.raises(FileNotFoundError) as err:
        datasets.land_raw_tables(spark, str(partial), str(tmp_path / "out"))
    assert "matriculas" in str(err.value) and "professores" not in str(err.value)
    assert not (tmp_path / "out").exists()


def test_landing_keeps_rows_and_order(spark, sf001, tmp_path):
    out = str(tmp_path / "landed")
    counts = {r.table: r.n_rows for r in datasets.land_raw_tables(spark, sf001, out).collect()}
    raw = pd.read_parquet(f"{sf001}/aprovacoes_vestibular.parquet")
    landed = spark.read.parquet(f"{out}/aprovacoes").orderBy("_source_row").toPandas()
    assert counts["aprovacoes"] == len(raw)
    assert list(landed["aprovacao_id"]) == list(raw["aprovacao_id"])


def test_curation_rerun_gives_identical_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "curated")
    datasets.curate_dataset(spark, sf001, out)
    first = spark.read.parquet(f"{out}/parquet/matriculas").collect()
    datasets.curate_dataset(spark, sf001, out)
    second = spark.read.parquet(f"{out}/parquet/matriculas").collect()
    assert sorted(first) == sorted(second)


def test_removed_rows_side_count(spark, odd):
    raw = pd.read_parquet(f"{odd}/matriculas.parquet")
    kept = curation.dedup_keep_first(spark, odd).count()
    assert curation.removed_by_dedup(spark, odd).first().n_removed == len(raw) - kept


def number(column):
    """Scores as pandas reads them, decimal commas allowed."""
    return pd.to_numeric(column.str.strip().str.replace(",", "."), errors="coerce")


def test_counts_made_while_cleaning(spark, odd):
    def observed(query, *names):
        counts = {name: Observation(name) for name in names}
        query(spark, odd, *counts.values()).collect()
        return {name: o.get for name, o in counts.items()}

    raw = {name: pd.read_parquet(f"{odd}/{name}.parquet") for name in TABLES}
    scores, diagnostics = number(raw["resultados_simulados"]["nota"]), number(raw["matriculas"]["nota_diagnostico"])
    outliers = {"outliers_nulled": int(((scores < 0) | (scores > 100)).sum())}
    assert observed(curation.nullify_outliers, "a") == {"a": outliers}
    over = curation.inconsistent_results(spark, odd).toPandas()
    limits = {"over_question_count": int(over["over_questions"].sum()), "over_time_limit": int(over["over_time"].sum())}
    assert observed(curation.clean_results, "b", "c") == {"b": outliers, "c": limits}
    assert observed(curation.clean_enrolments, "d") == {"d": {"outliers_nulled": int(((diagnostics < 0) | (diagnostics > 100)).sum())}}
    flagged = raw["aprovacoes_vestibular"]["chamada"].fillna("").str.match(r"(?i)\W*cadastro\s+duplicado\W*$")
    assert observed(curation.clean_approvals, "e") == {"e": {"flagged_dropped": int(flagged.sum())}}
    ids = raw["matriculas"]["matricula_id"]
    assert observed(curation.dedup_keep_first, "f", "g") == {"f": {"n_rows": len(ids)}, "g": {"n_rows": ids.nunique()}}


def test_analyses_of_curated_tables_are_the_same(spark, odd, tmp_path):
    datasets.curate_dataset(spark, odd, str(tmp_path))
    saved = curation.CuratedFolder(tmp_path)
    for query in (analytics.approval_rate_by_year, analytics.subject_performance, analytics.align_periods):
        assert query(spark, saved).collect() == query(spark, odd).collect()
    plan = analytics.attendance_rate(spark, saved)._jdf.queryExecution().toString()
    assert "presenca_id" not in plan.split("Physical Plan")[1]
    datasets.register_views(spark, saved)
    assert spark.sql("SELECT count(*) FROM matriculas").first()[0] == spark.read.parquet(f"{saved}/parquet/matriculas").count()


def test_csv_keeps_spaces_and_quoted_newlines(spark, tmp_path):
    rows = [(" A ", 'two\nlines, "quoted"'), ("", "\t"), ("x", "")]
    write_csv(spark.createDataFrame(rows, "id string, note string").coalesce(1), str(tmp_path / "t.csv"))
    assert sorted((r["id"], r["note"]) for r in read_csv_text(spark, str(tmp_path / "t.csv")).collect()) == sorted(rows)


def test_completeness_adds_up_declared_parts(spark, odd):
    got = {r["table"]: r for r in datasets.profile_completeness(spark, odd).collect()}
    declared = pd.read_parquet(f"{odd}/manifest.parquet")
    declared = declared.groupby(declared["table"].str.strip())["declared_rows"].sum()
    assert {t: r["declared_rows"] for t, r in got.items()} == {t: int(declared[t]) if t in declared else None for t in TABLES}
    assert {r["status"] for r in got.values()} <= {"complete", "truncated", "undeclared"}
