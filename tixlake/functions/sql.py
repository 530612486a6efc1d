"""SQL snippets (DuckDB dialect) stating the column rules of :mod:`columns` independently.

These let each report carry a plain SQL statement of what it computes, written
independently of the DataFrame code.
"""

from __future__ import annotations


def money_sql(x: str) -> str:
    """A FLOAT amount rounded half-up to cents, through its shortest decimal text."""
    return f"CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(18,2))"


def ts_sql(x: str) -> str:
    """Exact ``YYYY-MM-DD HH:MM:SS`` text naming a real instant, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def date_sql(x: str) -> str:
    """Exact ``YYYY-MM-DD`` text naming a real day, else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({x} AS DATE) END"
