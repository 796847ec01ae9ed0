"""Plain-SQL statements of what the queries return, for cross-checking.

Each ``<query>.sql`` file beside the operator code states the query's result
in DuckDB SQL over the tables registered as views under their own names.
They are tests, not an execution path: the jobs never run them. Parameters
appear as ``:as_of``, ``:limit``, ``:k``, ``:category`` and ``:term``.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from stockroom.plans.common import CATEGORY, NAME_TERM, TOP_K, TOP_LIMIT

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "streaming", "sources")

DEFAULT_PARAMS = {
    "limit": TOP_LIMIT,
    "k": TOP_K,
    "category": CATEGORY,
    "term": NAME_TERM,
}


def sql_files() -> dict[str, Path]:
    """Query name to its ``.sql`` file."""
    return {p.stem: p for folder in _FOLDERS for p in sorted((_PACKAGE / folder).glob("*.sql"))}


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, bool) or not isinstance(value, (int, str)):
        raise TypeError(f"unsupported parameter value {value!r}")
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("'", "''") + "'"


def render(sql: str, **params) -> str:
    """Replace ``:name`` placeholders with SQL literals."""
    values = {**DEFAULT_PARAMS, **params}

    def sub(match: re.Match) -> str:
        return _literal(values[match.group(1)])

    return re.sub(r"(?<![:\w]):(as_of|limit|k|category|term)\b", sub, sql)


def oracle_sql(name: str, **params) -> str:
    return render(sql_files()[name].read_text(), **params)


def default_oracle_sql(as_of: dt.date) -> dict[str, str]:
    """Every query's SQL at the jobs' default parameters, with ``as_of`` as today."""
    return {name: render(path.read_text(), as_of=as_of) for name, path in sql_files().items()}
