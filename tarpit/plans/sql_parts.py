"""Fragments of DuckDB SQL shared by the check queries of the jobs.

Each job has, where it can be stated in SQL, a query that restates what the
job returns in plain SQL over the same tables, so tests can compare the Spark
plan with an independent engine.
"""

from __future__ import annotations

ATTACK_TYPES_SQL = (
    "('cowrie.login.failed', 'cowrie.login.success', 'cowrie.command.input', "
    "'cowrie.session.file_download', 'cowrie.session.file_upload', 'cowrie.direct-tcpip.request')"
)

NUMBER_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def number(c: str) -> str:
    """Finite number of a text after trimming outer white space, else NULL."""
    t = trimmed(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def port(c: str) -> str:
    """Parsed number truncated toward zero to an INTEGER."""
    return f"TRY_CAST(trunc({number(c)}) AS INTEGER)"


def label(c: str = "eventid") -> str:
    return f"(CASE WHEN {c} IN {ATTACK_TYPES_SQL} THEN 1 ELSE 0 END)"


def half_even(num: str, den: str, places: int, scale: int = 1) -> str:
    """Exact round(scale * num / den, places), halves to even, 0 when den is 0."""
    f = scale * 10**places
    n = f"(CAST({num} AS HUGEINT) * {f})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({n} // {d})"
    r2 = f"(({n} - {q} * {d}) * 2)"
    return (
        f"(CASE WHEN {d} = 0 THEN 0.0 ELSE CAST((CASE WHEN {r2} > {d} THEN {q} + 1 "
        f"WHEN {r2} = {d} AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END) AS DOUBLE) / {10**places} END)"
    )


def half_up(num: str, den: str, places: int, scale: int = 1) -> str:
    """Exact round(scale * num / den, places), halves up, 0 when den is 0."""
    f = scale * 10**places
    n = f"(CAST({num} AS HUGEINT) * {2 * f})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN 0.0 ELSE CAST((({n} + {d}) // ({d} * 2)) AS DOUBLE) / {10**places} END)"
    )


def utc_hour(c: str) -> str:
    return f"CAST((epoch_us({c}) // 3600000000) % 24 AS INTEGER)"


def utc_date(c: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER) AS DATE)"
