"""Dates and start times written in mixed formats, parsed with built-in expressions only.

Accepted date shapes (the first space-separated token of the white-space-collapsed text):

* ``Y-M-D`` with ``-`` or ``/`` after each part, a four-digit year, one- or two-digit month and day;
* ``a-b-Y`` with the year last: day ``a`` and month ``b``, unless ``a <= 12 < b``, in which case
  the month comes first.

Calendar-invalid dates, year 0000 and any other shape are null. ``try_make_timestamp_ntz`` does
the calendar check without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column

from veredas.functions.text import as_sql, collapse_whitespace_sql, expr, lit_sql

_YMD = lit_sql(r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$")
_DMY = lit_sql(r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})$")
_HOUR_MINUTE = lit_sql(r"^([0-9]{1,2}):([0-9]{2})")


def _whole_number_sql(digits: str) -> str:
    """Digits as a number, and 0 for none. An empty text must not reach the cast: there each one raises
    an error inside, which takes longer than all else that is done to a row."""
    return f"try_cast(concat('0', {digits}) AS INT)"


def date_from_token_sql(token: str) -> str:
    """Date of one token, or null."""
    a = _whole_number_sql(f"regexp_extract({token}, {_DMY}, 1)")
    b = _whole_number_sql(f"regexp_extract({token}, {_DMY}, 2)")
    is_ymd = f"regexp_extract({token}, {_YMD}, 1) != ''"
    month_first = f"({a} <= 12 AND {b} > 12)"
    year = _whole_number_sql(
        f"CASE WHEN {is_ymd} THEN regexp_extract({token}, {_YMD}, 1) "
        f"ELSE regexp_extract({token}, {_DMY}, 3) END"
    )
    month = (
        f"CASE WHEN {is_ymd} THEN {_whole_number_sql(f'regexp_extract({token}, {_YMD}, 2)')} "
        f"WHEN {month_first} THEN {a} ELSE {b} END"
    )
    day = (
        f"CASE WHEN {is_ymd} THEN {_whole_number_sql(f'regexp_extract({token}, {_YMD}, 3)')} "
        f"WHEN {month_first} THEN {b} ELSE {a} END"
    )
    ts = f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)"
    return f"CASE WHEN {year} > 0 THEN CAST({ts} AS DATE) END"


def _once(value: str, name: str, result: str) -> str:
    """``result``, in which ``name`` stands for ``value``: however often it does, that is computed once."""
    return f"get(transform(array({value}), {name} -> {result}), 0)"


def repair_dates_sql(e: str) -> str:
    return _once(f"substring_index({collapse_whitespace_sql(e)}, ' ', 1)", "token", date_from_token_sql("token"))


def repair_timestamps_sql(e: str) -> str:
    day = _once("get(tokens, 0)", "token", date_from_token_sql("token"))
    second = "coalesce(get(tokens, 1), '')"
    hours = f"regexp_extract({second}, {_HOUR_MINUTE}, 1)"
    minutes = f"regexp_extract({second}, {_HOUR_MINUTE}, 2)"
    offset = f"({_whole_number_sql(hours)} * 60 + {_whole_number_sql(minutes)})"
    result = f"CASE WHEN {hours} != '' THEN timestampadd(MINUTE, {offset}, midnight) ELSE midnight END"
    return _once(f"split({collapse_whitespace_sql(e)}, ' ')", "tokens", _once(f"CAST({day} AS TIMESTAMP_NTZ)", "midnight", result))


def repair_dates(column: str) -> Column:
    """Mixed-format text to ``DateType``; anything unparsable is null."""
    return expr(repair_dates_sql(as_sql(column)))


def repair_timestamps(column: str) -> Column:
    """Mixed-format start time to ``TimestampNTZType`` at minute precision.

    The first token is read as a date (null date gives null). A second token starting with
    ``H:MM`` or ``HH:MM`` adds those hours and minutes to midnight, rolling over out-of-range
    values; seconds are ignored; any other second token leaves midnight."""
    return expr(repair_timestamps_sql(as_sql(column)))
