"""Column specifications of the nine school tables: raw text in, typed and normalised out.

Each table's specification maps every output column to one SQL expression over the raw row,
applied as a single ``selectExpr`` (one projection, one round trip to the JVM). Output is one row
per input row; repeats are kept (deduplication is a separate step). ``_source_order`` is carried
through when present so that later steps can keep the first row per key in file order. Raw nulls
count as empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veredas.functions.dates import repair_dates_sql, repair_timestamps_sql
from veredas.functions.numbers import (
    coerce_integers_sql,
    coerce_numbers_sql,
    is_outlier_sql,
    nullify_outside_sql,
)
from veredas.functions.text import (
    blank_to_null_sql,
    canonicalize_list_sql,
    canonicalize_sql,
    match_key_sql,
    name_sql,
    normalize_acronyms_sql,
    normalize_tax_ids_sql,
    title_case_sql,
)
from veredas.plans import dictionaries as D
from veredas.sources import ORDER_COL

SCORE_RANGE = (0.0, 100.0)


def subject_sql(e: str) -> str:
    """Subject label; an empty key gives null."""
    return canonicalize_sql(e, D.SUBJECTS, None, D.SUBJECT_ALIASES)


def place_sql(e: str) -> str:
    """City label from the dictionary, else the title-cased value; an empty key gives null."""
    return canonicalize_sql(e, D.CITIES, None, unknown_sql=title_case_sql(e))


def category_sql(labels: list[str], default: str | None = None) -> Callable[[str], str]:
    return lambda e: canonicalize_sql(e, labels, default)


def keep(e: str) -> str:
    return e


def lower_blank_to_null(e: str) -> str:
    return f"lower({blank_to_null_sql(e)})"


def scores_0_100(e: str) -> str:
    return nullify_outside_sql(coerce_numbers_sql(e), *SCORE_RANGE)


def subject_list_sql(e: str) -> str:
    return canonicalize_list_sql(e, D.SUBJECTS, D.SUBJECT_ALIASES)


# Raw table -> ordered output columns and the rule producing each from the raw column.
SPECS: dict[str, dict[str, Callable[[str], str]]] = {
    "professores": {
        "professor_id": keep,
        "nome_professor": title_case_sql,
        "email_professor": lower_blank_to_null,
        "materia_principal": subject_sql,
        "materias_ensina": subject_list_sql,
        "data_contratacao": repair_dates_sql,
        "status_professor": category_sql(D.TEACHER_STATUS),
        "unidade_base": category_sql(D.UNITS),
        "carga_horaria_semanal": coerce_integers_sql,
        "observacoes": blank_to_null_sql,
    },
    "estudantes": {
        "aluno_id": keep,
        "nome_aluno": title_case_sql,
        "cpf_ficticio": normalize_tax_ids_sql,
        "email_aluno": lower_blank_to_null,
        "telefone": blank_to_null_sql,
        "data_nascimento": repair_dates_sql,
        "cidade": place_sql,
        "escola_origem": category_sql(D.SCHOOL_TYPES, D.NOT_INFORMED),
        "data_cadastro": repair_dates_sql,
        "canal_captacao": category_sql(D.CHANNELS, D.NOT_INFORMED),
    },
    "ofertas_curso": {
        "oferta_id": keep,
        "professor_id": keep,
        "professor_nome_informado": keep,
        "ano": coerce_integers_sql,
        "turma": blank_to_null_sql,
        "turno": blank_to_null_sql,
        "unidade": category_sql(D.UNITS),
        "materia": subject_sql,
        "modalidade": category_sql(D.MODES),
        "carga_horaria_total": coerce_integers_sql,
        "preco_lista": coerce_integers_sql,
        "data_inicio": repair_dates_sql,
        "data_fim": repair_dates_sql,
    },
    "matriculas": {
        "matricula_id": keep,
        "aluno_id": keep,
        "oferta_id": keep,
        "ano": coerce_integers_sql,
        "materia_declarada": subject_sql,
        "data_matricula": repair_dates_sql,
        "bolsa_percentual": coerce_numbers_sql,
        "status_matricula": category_sql(D.ENROLMENT_STATUS, D.NOT_INFORMED),
        "nota_diagnostico": scores_0_100,
        "origem_captacao": category_sql(D.CHANNELS, D.NOT_INFORMED),
    },
    "aprovacoes_vestibular": {
        "aprovacao_id": keep,
        "aluno_id": keep,
        "ano_vestibular": coerce_integers_sql,
        "universidade": normalize_acronyms_sql,
        "curso_aprovado": blank_to_null_sql,
        "modalidade_vaga": category_sql(D.SEAT_TYPES, D.NOT_INFORMED),
        "chamada": category_sql(D.ADMISSION_ROUNDS),
        "bolsa_aprovacao": category_sql(D.YES_NO, D.NOT_INFORMED),
        "data_resultado": repair_dates_sql,
        "nota_final_vestibular": coerce_numbers_sql,
        "campus": place_sql,
    },
    "simulados": {
        "simulado_id": keep,
        "professor_id": keep,
        "professor_nome_informado": keep,
        "ano": coerce_integers_sql,
        "data_simulado": repair_dates_sql,
        "materia": subject_sql,
        "dificuldade": category_sql(D.DIFFICULTY, D.NOT_INFORMED),
        "tipo_simulado": blank_to_null_sql,
        "tema": blank_to_null_sql,
        "total_questoes": coerce_integers_sql,
        "tempo_limite_min": coerce_integers_sql,
    },
    "resultados_simulados": {
        "resultado_id": keep,
        "simulado_id": keep,
        "aluno_id": keep,
        "ano": coerce_integers_sql,
        "status_realizacao": category_sql(D.RESULT_STATUS, D.NOT_INFORMED),
        "nota": scores_0_100,
        "acertos": coerce_integers_sql,
        "tempo_finalizacao_min": coerce_numbers_sql,
        "inicio_simulado": repair_timestamps_sql,
        "dispositivo": category_sql(D.DEVICES, D.NOT_INFORMED),
        "tentativas": coerce_integers_sql,
        "unidade_aplicacao": category_sql(D.UNITS, D.NOT_INFORMED),
    },
    "aulas": {
        "aula_id": keep,
        "oferta_id": keep,
        "professor_id": keep,
        "ano": coerce_integers_sql,
        "data_aula": repair_dates_sql,
        "materia": subject_sql,
        "turma": blank_to_null_sql,
        "tema_aula": blank_to_null_sql,
        "duracao_min": coerce_numbers_sql,
        "modalidade_aula": category_sql(D.MODES, D.NOT_INFORMED),
    },
    "presencas_aulas": {
        "presenca_id": keep,
        "aula_id": keep,
        "aluno_id": keep,
        "status_presenca": category_sql(D.ATTENDANCE_STATUS, D.NOT_INFORMED),
        "atraso_min": coerce_numbers_sql,
        "justificativa": blank_to_null_sql,
    },
}


def apply_spec(raw: DataFrame, spec: dict[str, Callable[[str], str]]) -> DataFrame:
    """One ``selectExpr`` producing every output column of ``spec`` (plus ``_source_order``)."""
    exprs = [f"{rule(name_sql(col))} AS {name_sql(col)}" for col, rule in spec.items()]
    if ORDER_COL in raw.columns:
        exprs.append(name_sql(ORDER_COL))
    return raw.selectExpr(*exprs)


def flagged_duplicate_sql() -> str:
    """Approval rows re-registered as duplicates (admission round 'Cadastro duplicado?' in any
    spelling). A blank round is not flagged."""
    return f"{match_key_sql(name_sql('chamada'))} = '{D.DUPLICATE_FLAG_KEY}'"


def is_flagged_duplicate(raw: DataFrame | None = None) -> Column:
    return F.expr(flagged_duplicate_sql())


def drop_flagged_approvals(raw: DataFrame) -> DataFrame:
    """Approval rows without the flagged re-registrations."""
    return raw.where(f"NOT ({flagged_duplicate_sql()})")


def is_outlier(column: str, low: float, high: float) -> Column:
    """True for a parsed score outside the inclusive range (unparsable is not an outlier)."""
    return F.expr(is_outlier_sql(coerce_numbers_sql(name_sql(column)), low, high))


def _cleaner(source: str) -> Callable[[DataFrame], DataFrame]:
    def clean(raw: DataFrame) -> DataFrame:
        return apply_spec(raw, SPECS[source])

    clean.__name__ = f"clean_{source}"
    return clean


clean_teachers = _cleaner("professores")
clean_students = _cleaner("estudantes")
clean_offerings = _cleaner("ofertas_curso")
clean_enrolments = _cleaner("matriculas")
type_approvals = _cleaner("aprovacoes_vestibular")
clean_exams = _cleaner("simulados")
clean_results = _cleaner("resultados_simulados")
clean_classes = _cleaner("aulas")
clean_attendance = _cleaner("presencas_aulas")


def clean_approvals(raw: DataFrame) -> DataFrame:
    """Drops flagged re-registrations, then types and normalises the remaining approvals."""
    return type_approvals(drop_flagged_approvals(raw))


# Row filters applied to a raw table before deduplication (flagged approvals never claim a key).
ROW_FILTERS = {"aprovacoes_vestibular": drop_flagged_approvals}

# Typing of rows that already passed the row filter.
TYPERS = {"aprovacoes_vestibular": type_approvals}

# Raw table name -> (curated name, primary key, cleaning spec).
TABLES = {
    "professores": ("professores", "professor_id", clean_teachers),
    "estudantes": ("estudantes", "aluno_id", clean_students),
    "ofertas_curso": ("ofertas_curso", "oferta_id", clean_offerings),
    "matriculas": ("matriculas", "matricula_id", clean_enrolments),
    "aprovacoes_vestibular": ("aprovacoes", "aprovacao_id", clean_approvals),
    "simulados": ("simulados", "simulado_id", clean_exams),
    "resultados_simulados": ("resultados_sim", "resultado_id", clean_results),
    "aulas": ("aulas", "aula_id", clean_classes),
    "presencas_aulas": ("presencas_aulas", "presenca_id", clean_attendance),
}
SOURCE_OF = {curated: source for source, (curated, _, _) in TABLES.items()}
SOURCES = list(TABLES)
CURATED = [curated for curated, _, _ in TABLES.values()]

# Facts that carry a typed teacher name, reconciled against the teacher table and then dropped.
TEACHER_NAME_COLUMN = "professor_nome_informado"
RECONCILED = ["ofertas_curso", "simulados"]


def subject(column: str) -> Column:
    """Subject label of a column, as a Column."""
    return F.expr(subject_sql(name_sql(column)))
