"""Reference SQL of the queries, one ``<query>.sql`` file each.

The files state in plain SQL, over the raw tables registered as views under
their own names, what each query returns.  They are written for an embedded
SQL engine (DuckDB dialect) and serve as independent checks of the Spark
plans, which compute the same results differently (pre-aggregation, weighted
sums).  The text queries use two placeholders, filled by
:func:`reference_sql`: ``{token_pattern}`` and ``{removed_words}``.
"""

from __future__ import annotations

from pathlib import Path

from marketlens.functions.text import EXTRA_REMOVED_TOKENS, TOKEN_PATTERN, stop_words_offline

_DIR = Path(__file__).resolve().parent


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, placeholders filled in."""
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if "{token_pattern}" in text:
        text = text.replace("{token_pattern}", TOKEN_PATTERN.replace("'", "''"))
    if "{removed_words}" in text:
        words = sorted(set(stop_words_offline()) | set(EXTRA_REMOVED_TOKENS))
        text = text.replace("{removed_words}", ", ".join(_quote(w) for w in words))
    return text
