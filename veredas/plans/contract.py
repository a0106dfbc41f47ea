"""The column contract of the curated school tables."""

from __future__ import annotations

from pyspark.sql import types as T

from veredas.operators.contracts import ColumnRule as R
from veredas.operators.contracts import TableContract
from veredas.plans import dictionaries as D

S, L, DB, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()
YEARS = dict(low=2021, high=2025)
SCORE = dict(low=0, high=100)


def _with_default(labels: list[str]) -> list[str]:
    return labels if D.NOT_INFORMED in labels else labels + [D.NOT_INFORMED]


def _pk(name: str) -> R:
    return R(name, S, not_null=True, unique=True)


def _fk(name: str) -> R:
    return R(name, S, not_null=True)


CONTRACTS = [
    TableContract(
        "professores",
        (
            _pk("professor_id"),
            R("nome_professor", S),
            R("email_professor", S),
            R("materia_principal", S, allowed=D.SUBJECTS),
            R("materias_ensina", S),
            R("data_contratacao", DT),
            R("status_professor", S, allowed=D.TEACHER_STATUS),
            R("unidade_base", S, allowed=D.UNITS),
            R("carga_horaria_semanal", L, low=0, high=80),
            R("observacoes", S),
        ),
    ),
    TableContract(
        "estudantes",
        (
            _pk("aluno_id"),
            R("nome_aluno", S),
            R("cpf_ficticio", S),
            R("email_aluno", S),
            R("telefone", S),
            R("data_nascimento", DT),
            R("cidade", S),
            R("escola_origem", S, allowed=_with_default(D.SCHOOL_TYPES)),
            R("data_cadastro", DT),
            R("canal_captacao", S, allowed=_with_default(D.CHANNELS)),
        ),
    ),
    TableContract(
        "ofertas_curso",
        (
            _pk("oferta_id"),
            _fk("professor_id"),
            R("ano", L, **YEARS),
            R("turma", S),
            R("turno", S),
            R("unidade", S, allowed=D.UNITS),
            R("materia", S, allowed=D.SUBJECTS),
            R("modalidade", S, allowed=D.MODES),
            R("carga_horaria_total", L),
            R("preco_lista", L, low=0),
            R("data_inicio", DT),
            R("data_fim", DT),
        ),
    ),
    TableContract(
        "matriculas",
        (
            _pk("matricula_id"),
            _fk("aluno_id"),
            _fk("oferta_id"),
            R("ano", L, **YEARS),
            R("materia_declarada", S, allowed=D.SUBJECTS),
            R("data_matricula", DT),
            R("bolsa_percentual", DB, **SCORE),
            R("status_matricula", S, allowed=_with_default(D.ENROLMENT_STATUS)),
            R("nota_diagnostico", DB, **SCORE),
            R("origem_captacao", S),
        ),
    ),
    TableContract(
        "aprovacoes",
        (
            _pk("aprovacao_id"),
            _fk("aluno_id"),
            R("ano_vestibular", L, **YEARS),
            R("universidade", S),
            R("curso_aprovado", S),
            R("modalidade_vaga", S, allowed=_with_default(D.SEAT_TYPES)),
            R("chamada", S, allowed=D.ADMISSION_ROUNDS),
            R("bolsa_aprovacao", S, allowed=_with_default(D.YES_NO)),
            R("data_resultado", DT),
            R("nota_final_vestibular", DB, low=0, high=1000),
            R("campus", S),
        ),
    ),
    TableContract(
        "simulados",
        (
            _pk("simulado_id"),
            _fk("professor_id"),
            R("ano", L, **YEARS),
            R("data_simulado", DT),
            R("materia", S, allowed=D.SUBJECTS),
            R("dificuldade", S, allowed=_with_default(D.DIFFICULTY)),
            R("tipo_simulado", S),
            R("tema", S),
            R("total_questoes", L, low=1, high=300),
            R("tempo_limite_min", L, low=1, high=600),
        ),
    ),
    TableContract(
        "resultados_sim",
        (
            _pk("resultado_id"),
            _fk("simulado_id"),
            _fk("aluno_id"),
            R("ano", L, **YEARS),
            R("status_realizacao", S, allowed=_with_default(D.RESULT_STATUS)),
            R("nota", DB, **SCORE),
            R("acertos", L, low=0),
            R("tempo_finalizacao_min", DB),
            R("inicio_simulado", TS),
            R("dispositivo", S, allowed=_with_default(D.DEVICES)),
            R("tentativas", L),
            R("unidade_aplicacao", S, allowed=_with_default(D.UNITS)),
        ),
    ),
    TableContract(
        "aulas",
        (
            _pk("aula_id"),
            _fk("oferta_id"),
            _fk("professor_id"),
            R("ano", L, **YEARS),
            R("data_aula", DT),
            R("materia", S, allowed=D.SUBJECTS),
            R("turma", S),
            R("tema_aula", S),
            R("duracao_min", DB),
            R("modalidade_aula", S, allowed=_with_default(D.MODES)),
        ),
    ),
    TableContract(
        "presencas_aulas",
        (
            _pk("presenca_id"),
            _fk("aula_id"),
            _fk("aluno_id"),
            R("status_presenca", S, allowed=_with_default(D.ATTENDANCE_STATUS)),
            R("atraso_min", DB, low=0),
            R("justificativa", S),
        ),
    ),
]
