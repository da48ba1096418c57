"""Independent DuckDB statements of what each query returns.

Each ``<query>.sql`` file sits beside the code that computes the query and
reads the source tables under their own names; ``${other}`` in it stands for
another query's statement.  They are used as tests:
the Spark result must equal the DuckDB result as a multiset of rows.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("tillcast.operators", "tillcast.plans")


def by_query() -> dict[str, str]:
    """Query name -> SQL text, for every query that has one."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    def whole(text: str) -> str:
        return re.sub(r"\$\{(\w+)\}", lambda name: whole(out[name[1]]), text)

    return {name: whole(text) for name, text in out.items()}
