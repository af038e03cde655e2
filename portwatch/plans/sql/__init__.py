"""Reference SQL for the jobs, in the DuckDB dialect, one file per result.

A file may name another with ``{{name}}``; :func:`load` replaces it with
that file's query as a parenthesised subquery.  The tests run these
queries over the input tables, registered as views under their names, and
compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_REF = re.compile(r"\{\{(\w+)\}\}")


@cache
def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def load(name: str) -> str:
    """The query ``name`` with every ``{{other}}`` expanded."""
    return _REF.sub(lambda m: f"({load(m.group(1))})", _raw(name))


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
