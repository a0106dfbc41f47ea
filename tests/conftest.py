import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

SCHOOL_TABLES = [
    "professores",
    "estudantes",
    "ofertas_curso",
    "matriculas",
    "aprovacoes_vestibular",
    "simulados",
    "resultados_simulados",
    "aulas",
    "presencas_aulas",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from veredas.session import local_session

    session = local_session(cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/../odd" if not os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/odd"


def duckdb_views(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in [*SCHOOL_TABLES, "manifest"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 9)
    return value


def as_multiset(rows):
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)
