"""Cleaning rules on small rows built here, odd ones included, and their laws."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from veredas.functions import (
    blank_to_null,
    canonicalize,
    canonicalize_list,
    coerce_integers,
    coerce_numbers,
    collapse_whitespace,
    match_key,
    normalize_acronyms,
    normalize_tax_ids,
    repair_dates,
    repair_timestamps,
    title_case,
)
from veredas.functions.text import label_key
from veredas.plans import dictionaries as D
from veredas.plans.cleaning import place_sql
from pyspark.sql import functions as F


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn("v").alias("o")).orderBy("i").collect()]


def test_collapse_whitespace(spark):
    values = ["  a \t b\n", "x\xa0 y", "\x1ca\x1f", None, "", "ação  é"]
    assert apply(spark, collapse_whitespace, values) == ["a b", "x y", "a", "", "", "ação é"]


def test_blank_to_null(spark):
    values = ["  Ética ", "Funções\tafins", " ", None]
    assert apply(spark, blank_to_null, values) == ["Ética", "Funções afins", None, None]


def test_match_key_examples(spark):
    values = ["MATEMÁTICA", "Mat.", "1ª chamada", "Não-informado", "a - b", "?", None]
    expected = ["matematica", "mat", "1a chamada", "naoinformado", "a b", "", ""]
    assert apply(spark, match_key, values) == expected


def test_match_key_of_odd_text(spark):
    # Made-up spellings: ligatures, fractions, other scripts, letters above U+FFFF.
    keys = {
        "\ufb01loso\ufb01a": "filosofia", "½ ano": "12 ano", "Ⅻ": "xii", "e\u0301cole": "ecole", "Física": "fisica",
        "日本": "", "Œuvre": "uvre", "ß": "", "x\u2003y": "x y", "\U0001d41a\U0001d7d7 b\U0001f600": "a9 b",
    }
    assert apply(spark, match_key, list(keys)) == list(keys.values())
    assert [label_key(v) for v in keys] == list(keys.values())


def test_title_case(spark):
    values = ["MARIA DA SILVA", "d'ávila de souza-lima", "  ana   LUZ ", "ALUNO AVULSO (presencial)", None]
    expected = ["Maria Da Silva", "D'Ávila De Souza-Lima", "Ana Luz", "Aluno Avulso (Presencial)", ""]
    assert apply(spark, title_case, values) == expected
    assert apply(spark, title_case, ["ßa", "ﬁm", "Ssa"]) == ["Ssa", "Fim", "Ssa"]


def test_canonicalize_subjects(spark):
    def subject(c):
        return canonicalize(c, D.SUBJECTS, None, D.SUBJECT_ALIASES)

    values = ["MATEMATICA.", "Mat.", "portugues", " Artes ", "?", "-", None, "Matemática"]
    expected = ["Matemática", "Matemática", "Português", "Artes", None, None, None, "Matemática"]
    assert apply(spark, subject, values) == expected


def test_canonicalize_default_label(spark):
    def status(c):
        return canonicalize(c, D.ATTENDANCE_STATUS, D.NOT_INFORMED)

    assert apply(spark, status, ["presente.", " ", "Outro "]) == ["Presente", "Não informado", "Outro"]


def test_canonicalize_list(spark):
    def subjects(c):
        return canonicalize_list(c, D.SUBJECTS, D.SUBJECT_ALIASES)

    values = ["mat; FISICA;;mat", " ; ", "Artes ;Química", " . ;mat", None]
    expected = ["Matemática; Física; Matemática", None, "Artes; Química", " . ; Matemática", None]
    assert apply(spark, subjects, values) == expected


def test_normalize_acronyms(spark):
    values = ["u.f.l.m.", "ufLm", "I.F.L.M.", "Fac. Sul", "...", None]
    assert apply(spark, normalize_acronyms, values) == ["UFLM", "UFLM", "IFLM", "FAC SUL", None, None]


def test_places(spark):
    values = ["MARACANAU", "Fortaleza\t", "são bento do mar", "SERRA DO VENTO", " "]
    expected = ["Maracanaú", "Fortaleza", "São Bento Do Mar", "Serra Do Vento", None]
    assert apply(spark, lambda c: F.expr(place_sql(c)), values) == expected


def test_repair_dates(spark):
    values = [
        "2023-03-05", "2023/3/5", "2023-03/05", "2023-03-05 14:30", "15/11/2022", "03-16-2022",
        "04/05/2022", "31/02/2022", "13/13/2022", "05/03/22", "2023-03-05T14:30", "0000-01-01", "", None,
    ]
    d = dt.date
    expected = [
        d(2023, 3, 5), d(2023, 3, 5), d(2023, 3, 5), d(2023, 3, 5), d(2022, 11, 15), d(2022, 3, 16),
        d(2022, 5, 4), None, None, None, None, None, None, None,
    ]
    assert apply(spark, repair_dates, values) == expected


def test_repair_timestamps(spark):
    values = ["05/03/2023 9:07:59", "2023-03-05 9h", "2023-01-01 25:99", "2023-03-05", "2023-03-05T14:30"]
    t = dt.datetime
    expected = [t(2023, 3, 5, 9, 7), t(2023, 3, 5), t(2023, 1, 2, 2, 39), t(2023, 3, 5), None]
    assert apply(spark, repair_timestamps, values) == expected


def test_tax_ids(spark):
    values = ["000.111.222-33", "123", "029860696137", "não possui", "", None]
    assert apply(spark, normalize_tax_ids, values) == ["00011122233", "00000000123", None, None, None, None]


def test_coerce_numbers(spark):
    values = ["7,5", "1e3", ".5", "10", "1.234,56", "1d", "0x1p3", "n/a", "--", "inf", "-Infinity", "nan", " 3 ", None]
    expected = [7.5, 1000.0, 0.5, 10.0, None, None, None, None, None, float("inf"), float("-inf"), None, 3.0, None]
    assert apply(spark, coerce_numbers, values) == expected


def test_coerce_integers(spark):
    values = ["45", "2,5", "3.5", "10.0", "2023,0", "1e3", "nan", "", "inf", "1e30"]
    assert apply(spark, coerce_integers, values) == [45, 2, 4, 10, 2023, 1000, None, None, None, None]


TEXT = st.text(alphabet=st.sampled_from(list("aÁé ç\t\xa0-.'?Zx1ª́")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_rules_are_idempotent_and_total(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(
        collapse_whitespace("v").alias("c"), match_key("v").alias("k"), title_case("v").alias("t")
    )
    twice = once.select(
        collapse_whitespace("c").alias("c2"), match_key("k").alias("k2"), title_case("t").alias("t2"),
        "c", "k", "t",
    ).collect()
    for r in twice:
        assert r.c2 == r.c and r.k2 == r.k and r.t2 == r.t
        assert "  " not in r.c and r.c == r.c.strip(" ")
    assert [r.k for r in twice] == [label_key(v) for v in values]


def test_a_date_text_is_tidied_once():
    from veredas.functions.dates import repair_dates_sql, repair_timestamps_sql

    assert repair_dates_sql("x").count("regexp_replace") == 1
    assert repair_timestamps_sql("x").count("regexp_replace") == 1
