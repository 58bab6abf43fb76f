"""Independent SQL statements of job results, used to test the jobs.

Each ``<name>.sql`` file beside this module states what the job ``<name>``
returns, in standard SQL over the landed tables registered as views under
their own names (DuckDB dialect). Jobs whose result SQL cannot state
(XML parsing, approximate sketches, incremental runs) have no file.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{{part}}`` inserts the shared CTEs of
    ``_part.sql`` (common building blocks such as the code crosswalk)."""
    text = _read(name)
    for _ in range(5):
        parts = set(re.findall(r"\{\{(\w+)\}\}", text))
        if not parts:
            break
        for part in parts:
            text = text.replace("{{" + part + "}}", _read("_" + part).strip().rstrip(","))
    return text


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
