"""Reference SQL of the queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file computes, over tables registered under their
own names, the rows the query of the same name returns.  They are used to
test the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("orrery.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files("orrery.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
