"""DuckDB SQL stating what SQL-expressible queries return, used to test them.

Each ``<query>.sql`` file is one statement over the raw tables registered as
views under their table names.  ``TX_CTE`` and ``MEMBERS_CTE`` stand for the
shared definitions of the typed transactions (``tx``) and typed members (``m``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _part(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().strip()


def load(name: str) -> str:
    """Full SQL of one query."""
    text = (_HERE / f"{name}.sql").read_text()
    text = text.replace("TX_CTE", _part("typed_transactions"))
    text = text.replace("MEMBERS_CTE", _part("typed_members"))
    text = text.replace("LABEL_PERIODS_CTE", _part("label_periods"))
    return text


def all_queries() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("[a-z]*.sql"))}
