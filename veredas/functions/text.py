"""Text normalisation as Spark SQL expressions.

Every rule is written once, as a builder of SQL expression text (``*_sql``), so that a whole
table specification becomes one ``selectExpr`` — one call into the JVM, planned and code-generated
as a single projection. The ``Column`` functions wrap the builders for use with ``select``; they
take a column name or any SQL expression.

The comparison key (``match_key``) is what dictionaries are looked up by: it ignores case,
accents, decomposed versus precomposed letters, punctuation and spacing. Spark has no Unicode
normalisation function, so the accent fold is a ``translate`` table generated at import time from
``unicodedata`` by one rule: lower-case a character, decompose it (NFKD), drop combining marks and
keep only ``a-z``, ``0-9`` and white space. Characters whose fold is longer than one character
(ligatures, fractions, enclosed numbers) are expanded per character on the rare rows holding one.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.split()`` and ``re`` ``\s`` treat as white space, listed
# explicitly because Java's ``\s`` only knows ASCII white space and not U+001C..U+001F.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
WS_RUN = f"[{WHITESPACE_CLASS}]+"
EDGE_WS = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
NOT_KEY_CHAR = f"[^a-z0-9{WHITESPACE_CLASS}]"


def lit_sql(value: str | None) -> str:
    """SQL string literal of ``value`` (backslashes and quotes escaped); None is NULL."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_sql(column: str) -> str:
    """Quoted identifier of a column name."""
    return "`" + column.replace("`", "``") + "`"


def as_sql(column: str) -> str:
    """A plain column name is quoted; anything else is taken as an SQL expression."""
    return name_sql(column) if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", column) else column


def expr(sql: str) -> Column:
    return F.expr(sql)


@lru_cache(maxsize=1)
def _folds() -> dict[str, str]:
    """What every character beyond ASCII leaves in a comparison key: the lower-case letters,
    digits and white space of its compatibility decomposition. Characters that leave nothing are
    not listed."""
    found = {}
    for code in range(0x80, sys.maxunicode + 1):
        decomposed = unicodedata.normalize("NFKD", chr(code))
        if left := re.sub(r"[^a-z0-9\s]", "", decomposed):
            found[chr(code)] = left
    return found


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """The folds as (from, to) of equal length, and those to more than one character."""
    single = {ch: left for ch, left in _folds().items() if len(left) == 1}
    multi = tuple((ch, left) for ch, left in _folds().items() if len(left) > 1)
    return "".join(single), "".join(single.values()), multi


def label_key(label: str) -> str:
    """The comparison key of a dictionary label."""
    folded = "".join(_folds().get(ch, ch) for ch in label.lower())
    return " ".join(re.sub(NOT_KEY_CHAR, "", folded).split())


def _char_class(chars: list[str]) -> str:
    """Regex character class of ``chars`` written as code-point ranges (a long list of single
    characters compiles into a slow chain of predicates in Java)."""
    cps = sorted({ord(ch) for ch in chars})
    ranges, start, prev = [], cps[0], cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        ranges.append(f"\\x{{{start:x}}}" if start == prev else f"\\x{{{start:x}}}-\\x{{{prev:x}}}")
        if cp is not None:
            start = prev = cp
    return "[" + "".join(ranges) + "]"


# ----------------------------------------------------------------------------------------------
# SQL builders
# ----------------------------------------------------------------------------------------------


def collapse_whitespace_sql(e: str) -> str:
    return f"trim(regexp_replace(coalesce({e}, ''), {lit_sql(WS_RUN)}, ' '))"


def trim_whitespace_sql(e: str) -> str:
    return f"regexp_replace({e}, {lit_sql(EDGE_WS)}, '')"


def blank_to_null_sql(e: str) -> str:
    return f"nullif({collapse_whitespace_sql(e)}, '')"


@lru_cache(maxsize=1)
def _fold_sql_parts() -> tuple[str, str, str, str, str]:
    src, dst, multi = _fold_tables()
    sources = "".join(ch for ch, _ in multi)
    expansions = "|".join(out for _, out in multi)
    return (
        lit_sql(src),
        lit_sql(dst),
        lit_sql(sources),
        lit_sql(expansions),
        lit_sql(_char_class([ch for ch, _ in multi])),
    )


def _fold_accents_sql(e: str) -> str:
    """Accent fold of text. Multi-character folds are looked up per character by its position in
    one literal string of sources, indexing one literal list of expansions."""
    src, dst, sources, expansions, multi_class = _fold_sql_parts()
    per_char = (
        f"array_join(transform(regexp_extract_all({e}, '(?s).', 0), ch -> CASE WHEN instr({sources}, ch) > 0 "
        f"THEN get(split({expansions}, '[|]'), instr({sources}, ch) - 1) ELSE ch END), '')"
    )
    expanded = f"CASE WHEN {e} RLIKE {multi_class} THEN {per_char} ELSE {e} END"
    return f"translate({expanded}, {src}, {dst})"


def match_key_sql(e: str) -> str:
    s = f"lower({collapse_whitespace_sql(e)})"
    non_ascii = lit_sql(r"[^\x00-\x7f]")
    folded = f"CASE WHEN {s} RLIKE {non_ascii} THEN {_fold_accents_sql(s)} ELSE {s} END"
    stripped = f"regexp_replace({folded}, {lit_sql(NOT_KEY_CHAR)}, '')"
    return f"trim(regexp_replace({stripped}, {lit_sql(WS_RUN)}, ' '))"


_LETTER_RUNS = lit_sql(r"(\p{L}+|\P{L}+)")
_STARTS_WITH_LETTER = lit_sql(r"^\p{L}")


def title_case_sql(e: str) -> str:
    tokens = f"regexp_extract_all({collapse_whitespace_sql(e)}, {_LETTER_RUNS}, 1)"
    # The capital form of one letter can be several, as for "ß"; only the first stays a capital.
    first = "upper(substring(t, 1, 1))"
    cased = (
        f"transform({tokens}, t -> CASE WHEN t RLIKE {_STARTS_WITH_LETTER} "
        f"THEN concat(substring({first}, 1, 1), lower(substring({first}, 2)), lower(substring(t, 2))) ELSE t END)"
    )
    return f"array_join({cased}, '')"


def dictionary_map_sql(labels: Sequence[str], aliases: Mapping[str, str] | None = None) -> str:
    """Literal map from comparison key to label: each label under its own key, plus aliases."""
    entries: dict[str, str] = {label_key(label): label for label in labels}
    entries.update(aliases or {})
    kv = ", ".join(f"{lit_sql(k)}, {lit_sql(v)}" for k, v in entries.items())
    return f"map({kv})"


def canonicalize_sql(
    e: str,
    labels: Sequence[str],
    default: str | None = None,
    aliases: Mapping[str, str] | None = None,
    unknown_sql: str | None = None,
) -> str:
    key = match_key_sql(e)
    fallback = collapse_whitespace_sql(e) if unknown_sql is None else unknown_sql
    exact = ", ".join(lit_sql(label) for label in labels)
    # Values already written exactly as a label are the common case and skip the key.
    return (
        f"CASE WHEN {e} IN ({exact}) THEN {e} "
        f"WHEN {key} = '' THEN {lit_sql(default)} "
        f"ELSE coalesce(try_element_at({dictionary_map_sql(labels, aliases)}, {key}), {fallback}) END"
    )


def canonicalize_list_sql(
    e: str,
    labels: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    separator: str = ";",
    joiner: str = "; ",
) -> str:
    items = f"split(coalesce({e}, ''), {lit_sql(re.escape(separator))})"
    kept = f"filter({items}, item -> {collapse_whitespace_sql('item')} != '')"
    key = match_key_sql("item")
    mapped = (
        f"transform({kept}, item -> CASE WHEN {key} = '' THEN item ELSE "
        f"coalesce(try_element_at({dictionary_map_sql(labels, aliases)}, {key}), "
        f"{collapse_whitespace_sql('item')}) END)"
    )
    return f"nullif(array_join({mapped}, {lit_sql(joiner)}), '')"


def normalize_acronyms_sql(e: str) -> str:
    return f"nullif(upper({match_key_sql(e)}), '')"


def normalize_tax_ids_sql(e: str, width: int = 11) -> str:
    digits = f"regexp_replace(coalesce({e}, ''), '[^0-9]', '')"
    return (
        f"CASE WHEN length({digits}) BETWEEN 1 AND {width} "
        f"THEN lpad({digits}, {width}, '0') END"
    )


# ----------------------------------------------------------------------------------------------
# Column functions (column name or SQL expression in, Column out)
# ----------------------------------------------------------------------------------------------


def collapse_whitespace(column: str) -> Column:
    """Each run of Unicode white space becomes one space, ends are trimmed, null becomes ''."""
    return expr(collapse_whitespace_sql(as_sql(column)))


def trim_whitespace(column: str) -> Column:
    """Strips Unicode white space at both ends only; null stays null."""
    return expr(trim_whitespace_sql(as_sql(column)))


def blank_to_null(column: str) -> Column:
    """``collapse_whitespace``, then an empty result becomes null."""
    return expr(blank_to_null_sql(as_sql(column)))


def match_key(column: str) -> Column:
    """Comparison key: collapse, lower-case, NFKD fold, delete all but a-z, 0-9 and spaces,
    collapse again. Never null. Pure-ASCII text skips the accent fold."""
    return expr(match_key_sql(as_sql(column)))


def title_case(column: str) -> Column:
    """Collapse white space, then upper-case the first letter of every maximal run of letters
    and lower-case the rest. Blank or null gives ''."""
    return expr(title_case_sql(as_sql(column)))


def canonicalize(
    column: str,
    labels: Sequence[str],
    default: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Dictionary lookup by comparison key. An empty key gives ``default``; a known key its
    label; an unknown value is kept, white-space collapsed."""
    return expr(canonicalize_sql(as_sql(column), labels, default, aliases))


def canonicalize_list(
    column: str,
    labels: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    separator: str = ";",
    joiner: str = "; ",
) -> Column:
    """Splits on ``separator``, drops items blank after collapsing, canonicalises the rest
    (an item with an empty key but visible characters is kept as written), and joins them.
    No items left gives null. Item order and repeats are kept."""
    return expr(canonicalize_list_sql(as_sql(column), labels, aliases, separator, joiner))


def normalize_acronyms(column: str) -> Column:
    """Upper-cased comparison key; an empty key gives null."""
    return expr(normalize_acronyms_sql(as_sql(column)))


def normalize_tax_ids(column: str, width: int = 11) -> Column:
    """Keeps the digits; 1..width digits are left-padded with zeros to ``width``, anything
    else is null. No checksum is tested."""
    return expr(normalize_tax_ids_sql(as_sql(column), width))
