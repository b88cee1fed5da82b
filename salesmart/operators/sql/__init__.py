"""Reference SQL, in DuckDB's dialect, stating what each report returns.

Each file computes one report straight from the table with plain SQL, as an
independent statement of its result for tests.  Ratios are rounded on
integers (cents) so that no engine's decimal division decides the last
digit: for numerator n and positive divisor d, round half away from zero is
sign(n) * ((2|n| + d) // (2d)).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text stored beside the reports for `name`."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
