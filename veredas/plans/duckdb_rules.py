"""Cleaning rules written as DuckDB SQL text, for the SQL statements that state independently
what some queries return (tables registered as views under their raw names). They are not used
to compute anything in Spark."""

from __future__ import annotations

# White space as Python sees it, in RE2 syntax.
WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def collapse(e: str) -> str:
    return f"trim(regexp_replace(coalesce({e}, ''), '{WS}+', ' ', 'g'))"


def trim_ws(e: str) -> str:
    return f"regexp_replace(regexp_replace({e}, '^{WS}+', ''), '{WS}+$', '')"


def number(e: str, decimal_comma: bool = True) -> str:
    s = trim_ws(f"coalesce({e}, '')")
    if decimal_comma:
        s = f"replace({s}, ',', '.')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity)') THEN "
        f"CASE WHEN starts_with({s}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)"
    )


def integer(e: str) -> str:
    n = number(e)
    return f"(CASE WHEN isfinite({n}) THEN TRY_CAST(round_even({n}, 0) AS BIGINT) END)"


def key(e: str) -> str:
    """Comparison key for Latin text (accents stripped, punctuation deleted). The ordinal
    indicators are folded explicitly because ``strip_accents`` keeps them."""
    s = f"strip_accents(replace(replace(lower({collapse(e)}), 'ª', 'a'), 'º', 'o'))"
    return f"trim(regexp_replace(regexp_replace({s}, '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g'))"


def first_per_key(table: str, key_col: str, where: str = "true") -> str:
    """Rows of ``table`` (read in file order) kept first per ``key_col``."""
    return (
        f"(SELECT * EXCLUDE (_pos, _rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key_col} ORDER BY _pos) AS _rn FROM (SELECT *, row_number() OVER () AS _pos "
        f"FROM {table}) WHERE {where}) WHERE _rn = 1)"
    )


def canonical(
    e: str, labels: list[str], default: str | None, aliases: dict[str, str] | None = None
) -> str:
    """Dictionary lookup by comparison key (labels exact, empty key to default, unknown kept)."""
    from veredas.functions.text import label_key

    def lit(v: str | None) -> str:
        return "NULL" if v is None else "'" + v.replace("'", "''") + "'"

    entries = {label_key(label): label for label in labels}
    entries.update(aliases or {})
    cases = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in entries.items())
    exact = ", ".join(lit(label) for label in labels)
    return (
        f"(CASE WHEN {e} IN ({exact}) THEN {e} WHEN {key(e)} = '' THEN {lit(default)} "
        f"ELSE coalesce(CASE {key(e)} {cases} END, {collapse(e)}) END)"
    )


def score(e: str) -> str:
    """Parsed score with values outside 0..100 nulled."""
    n = number(e)
    return f"(CASE WHEN {n} BETWEEN 0 AND 100 THEN {n} END)"


def date(e: str) -> str:
    """Mixed-format date of the first token: Y-M-D, or a-b-Y with day first unless a <= 12 < b."""
    t = f"split_part({collapse(e)}, ' ', 1)"
    ymd = "^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"
    dmy = "^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})$"
    a = f"TRY_CAST(regexp_extract({t}, '{dmy}', 1) AS INT)"
    b = f"TRY_CAST(regexp_extract({t}, '{dmy}', 2) AS INT)"
    is_ymd = f"regexp_matches({t}, '{ymd}')"
    y = f"(CASE WHEN {is_ymd} THEN TRY_CAST(regexp_extract({t}, '{ymd}', 1) AS INT) ELSE TRY_CAST(regexp_extract({t}, '{dmy}', 3) AS INT) END)"
    m = f"(CASE WHEN {is_ymd} THEN TRY_CAST(regexp_extract({t}, '{ymd}', 2) AS INT) WHEN {a} <= 12 AND {b} > 12 THEN {a} ELSE {b} END)"
    d = f"(CASE WHEN {is_ymd} THEN TRY_CAST(regexp_extract({t}, '{ymd}', 3) AS INT) WHEN {a} <= 12 AND {b} > 12 THEN {b} ELSE {a} END)"
    return f"(CASE WHEN {y} > 0 THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)"


def timestamp(e: str) -> str:
    """Start time: the first token as a date, plus a leading H:MM of the second token."""
    day = date(e)
    second = f"coalesce(split_part({collapse(e)}, ' ', 2), '')"
    h = f"regexp_extract({second}, '^([0-9]{{1,2}}):([0-9]{{2}})', 1)"
    m = f"regexp_extract({second}, '^([0-9]{{1,2}}):([0-9]{{2}})', 2)"
    return (
        f"(CASE WHEN {h} != '' THEN CAST({day} AS TIMESTAMP) + to_minutes(CAST({h} AS BIGINT) * 60 + CAST({m} AS BIGINT)) "
        f"ELSE CAST({day} AS TIMESTAMP) END)"
    )
