"""Reference SQL of the results, for DuckDB over the input tables.

Each result with a reference query has ``operators/<name>.sql``; it continues
the shared ``WITH`` list of ``operators/campaign_bases.sql``. The SQL states
what a result must contain independently of the Spark plan and is used to
check the jobs on sample data.
"""

from __future__ import annotations

import functools
from pathlib import Path

_DIR = Path(__file__).parent / "operators"
_PRELUDE = "campaign_bases"


@functools.cache
def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str | None:
    """The full DuckDB query for result ``name``, or None if it has none."""
    if not (_DIR / f"{name}.sql").exists():
        return None
    body = _read(name).strip()
    return _read(_PRELUDE).rstrip() + "\n" + body + "\n"
