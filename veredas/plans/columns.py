"""Single-column cleaning jobs over whole raw tables: each returns the table's id and one
cleaned column, one row per input row (repeats kept). They expose each cleaning rule of the
curation on its own, for inspection and for testing rules against independent
implementations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veredas.functions.dates import repair_dates_sql, repair_timestamps_sql
from veredas.functions.numbers import coerce_integers_sql, coerce_numbers_sql
from veredas.functions.text import (
    blank_to_null_sql,
    collapse_whitespace_sql,
    match_key_sql,
    name_sql,
    normalize_acronyms_sql,
    normalize_tax_ids_sql,
    title_case_sql,
)
from veredas.plans import dictionaries as D
from veredas.plans import duckdb_rules as R
from veredas.plans.cleaning import place_sql, subject_list_sql, subject_sql
from veredas.sources import read_raw_table


def _column_job(
    table: str, key: str, column: str, rule: Callable[[str], str], keep_raw: bool = False, out: str | None = None
) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = read_raw_table(spark, source_dir, table, with_order=False)
        exprs = [name_sql(key)]
        if keep_raw:
            exprs.append(name_sql(column))
        exprs.append(f"{rule(name_sql(column))} AS {name_sql(out or column)}")
        return raw.selectExpr(*exprs)

    return job


collapse_whitespace = _column_job("professores", "professor_id", "observacoes", collapse_whitespace_sql)
collapse_whitespace.__doc__ = "Teacher notes with white-space runs collapsed and ends trimmed."
blank_to_null = _column_job("aulas", "aula_id", "tema_aula", blank_to_null_sql)
blank_to_null.__doc__ = "Class topics white-space collapsed, empty results null."
match_key = _column_job("ofertas_curso", "oferta_id", "materia", match_key_sql, keep_raw=True, out="materia_key")
match_key.__doc__ = "Comparison key of each offering subject, next to the raw value."
title_case = _column_job("estudantes", "aluno_id", "nome_aluno", title_case_sql)
title_case.__doc__ = "Student names in title case."
canonicalize = _column_job("ofertas_curso", "oferta_id", "materia", subject_sql)
canonicalize.__doc__ = "Offering subjects mapped to canonical labels; unknown values kept."
canonicalize_list = _column_job("professores", "professor_id", "materias_ensina", subject_list_sql)
canonicalize_list.__doc__ = "Teachers' subject lists canonicalised item by item."
normalize_acronyms = _column_job("aprovacoes_vestibular", "aprovacao_id", "universidade", normalize_acronyms_sql)
normalize_acronyms.__doc__ = "University acronyms as upper-cased comparison keys."
canonicalize_places = _column_job("estudantes", "aluno_id", "cidade", place_sql)
canonicalize_places.__doc__ = "Student cities mapped to dictionary names, unknown places title-cased."
repair_dates = _column_job("estudantes", "aluno_id", "data_nascimento", repair_dates_sql)
repair_dates.__doc__ = "Student birth dates parsed from mixed formats."
repair_timestamps = _column_job("resultados_simulados", "resultado_id", "inicio_simulado", repair_timestamps_sql)
repair_timestamps.__doc__ = "Mock-exam start times parsed to the minute, rolling over out-of-range times."
normalize_tax_ids = _column_job("estudantes", "aluno_id", "cpf_ficticio", normalize_tax_ids_sql)
normalize_tax_ids.__doc__ = "Invented tax ids reduced to eleven zero-padded digits."
coerce_numbers = _column_job("resultados_simulados", "resultado_id", "tempo_finalizacao_min", coerce_numbers_sql)
coerce_numbers.__doc__ = "Finishing times parsed as doubles (decimal commas accepted)."
coerce_integers = _column_job("simulados", "simulado_id", "total_questoes", coerce_integers_sql)
coerce_integers.__doc__ = "Question counts parsed as longs, rounding half to even."


# SQL (DuckDB, raw tables as views) stating what some of these jobs return.
TAX_IDS_SQL = f"""
SELECT aluno_id,
       CASE WHEN length(regexp_replace(coalesce(cpf_ficticio, ''), '[^0-9]', '', 'g')) BETWEEN 1 AND 11
            THEN lpad(regexp_replace(coalesce(cpf_ficticio, ''), '[^0-9]', '', 'g'), 11, '0') END
       AS cpf_ficticio
FROM estudantes
"""

FINISHING_TIMES_SQL = f"""
SELECT resultado_id, {R.number('tempo_finalizacao_min')} AS tempo_finalizacao_min
FROM resultados_simulados
"""

QUESTION_COUNTS_SQL = f"""
SELECT simulado_id, {R.integer('total_questoes')} AS total_questoes FROM simulados
"""

TEACHER_NOTES_SQL = f"""
SELECT professor_id, {R.collapse('observacoes')} AS observacoes FROM professores
"""

CLASS_TOPICS_SQL = f"""
SELECT aula_id, nullif({R.collapse('tema_aula')}, '') AS tema_aula FROM aulas
"""

SCORES_0_100_SQL = f"""
SELECT resultado_id, {R.score('nota')} AS nota FROM resultados_simulados
"""

UNIVERSITY_ACRONYMS_SQL = f"""
SELECT aprovacao_id, nullif(upper({R.key('universidade')}), '') AS universidade FROM aprovacoes_vestibular
"""

OFFERING_SUBJECTS_SQL = f"""
SELECT oferta_id, {R.canonical('materia', D.SUBJECTS, None, D.SUBJECT_ALIASES)} AS materia FROM ofertas_curso
"""

BIRTH_DATES_SQL = f"""
SELECT aluno_id, {R.date('data_nascimento')} AS data_nascimento FROM estudantes
"""

CLEAN_ATTENDANCE_SQL = f"""
SELECT presenca_id, aula_id, aluno_id,
       {R.canonical('status_presenca', D.ATTENDANCE_STATUS, D.NOT_INFORMED)} AS status_presenca,
       {R.number('atraso_min')} AS atraso_min,
       nullif({R.collapse('justificativa')}, '') AS justificativa
FROM presencas_aulas
"""


def _blank_to_null(col: str) -> str:
    return f"nullif({R.collapse(col)}, '')"


def _subject(col: str) -> str:
    return R.canonical(col, D.SUBJECTS, None, D.SUBJECT_ALIASES)


CLEAN_ENROLMENTS_SQL = f"""
SELECT matricula_id, aluno_id, oferta_id, {R.integer('ano')} AS ano,
       {_subject('materia_declarada')} AS materia_declarada,
       {R.date('data_matricula')} AS data_matricula,
       {R.number('bolsa_percentual')} AS bolsa_percentual,
       {R.canonical('status_matricula', D.ENROLMENT_STATUS, D.NOT_INFORMED)} AS status_matricula,
       {R.score('nota_diagnostico')} AS nota_diagnostico,
       {R.canonical('origem_captacao', D.CHANNELS, D.NOT_INFORMED)} AS origem_captacao
FROM matriculas
"""

CLEAN_OFFERINGS_SQL = f"""
SELECT oferta_id, professor_id, professor_nome_informado, {R.integer('ano')} AS ano,
       {_blank_to_null('turma')} AS turma, {_blank_to_null('turno')} AS turno,
       {R.canonical('unidade', D.UNITS, None)} AS unidade, {_subject('materia')} AS materia,
       {R.canonical('modalidade', D.MODES, None)} AS modalidade,
       {R.integer('carga_horaria_total')} AS carga_horaria_total, {R.integer('preco_lista')} AS preco_lista,
       {R.date('data_inicio')} AS data_inicio, {R.date('data_fim')} AS data_fim
FROM ofertas_curso
"""

CLEAN_EXAMS_SQL = f"""
SELECT simulado_id, professor_id, professor_nome_informado, {R.integer('ano')} AS ano,
       {R.date('data_simulado')} AS data_simulado, {_subject('materia')} AS materia,
       {R.canonical('dificuldade', D.DIFFICULTY, D.NOT_INFORMED)} AS dificuldade,
       {_blank_to_null('tipo_simulado')} AS tipo_simulado, {_blank_to_null('tema')} AS tema,
       {R.integer('total_questoes')} AS total_questoes, {R.integer('tempo_limite_min')} AS tempo_limite_min
FROM simulados
"""

CLEAN_CLASSES_SQL = f"""
SELECT aula_id, oferta_id, professor_id, {R.integer('ano')} AS ano, {R.date('data_aula')} AS data_aula,
       {_subject('materia')} AS materia, {_blank_to_null('turma')} AS turma,
       {_blank_to_null('tema_aula')} AS tema_aula, {R.number('duracao_min')} AS duracao_min,
       {R.canonical('modalidade_aula', D.MODES, D.NOT_INFORMED)} AS modalidade_aula
FROM aulas
"""

START_TIMES_SQL = f"""
SELECT resultado_id, {R.timestamp('inicio_simulado')} AS inicio_simulado FROM resultados_simulados
"""

CLEAN_RESULTS_SQL = f"""
SELECT resultado_id, simulado_id, aluno_id, {R.integer('ano')} AS ano,
       {R.canonical('status_realizacao', D.RESULT_STATUS, D.NOT_INFORMED)} AS status_realizacao,
       {R.score('nota')} AS nota, {R.integer('acertos')} AS acertos,
       {R.number('tempo_finalizacao_min')} AS tempo_finalizacao_min,
       {R.timestamp('inicio_simulado')} AS inicio_simulado,
       {R.canonical('dispositivo', D.DEVICES, D.NOT_INFORMED)} AS dispositivo,
       {R.integer('tentativas')} AS tentativas,
       {R.canonical('unidade_aplicacao', D.UNITS, D.NOT_INFORMED)} AS unidade_aplicacao
FROM resultados_simulados
"""

SUBJECT_KEYS_SQL = f"""
SELECT oferta_id, materia, {R.key('materia')} AS materia_key FROM ofertas_curso
"""

SUBJECT_LISTS_SQL = f"""
SELECT professor_id,
       nullif(array_to_string(list_transform(
         list_filter(string_split(coalesce(materias_ensina, ''), ';'), lambda item: {R.collapse('item')} != ''),
         lambda item: CASE WHEN {R.key('item')} = '' THEN item ELSE {R.canonical('item', D.SUBJECTS, None, D.SUBJECT_ALIASES)} END),
         '; '), '') AS materias_ensina
FROM professores
"""
