"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is a query over the input tables registered as views
under their own names.  A first line ``-- with: <fragment>`` prepends the
common table expressions of ``<fragment>.sql`` (several fragments are
separated by commas); the job file then continues the WITH list or gives the
final SELECT.  Tests
run the files in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def compose(fragments: list[str], body: str) -> str:
    """A query made of the common table expressions of ``fragments`` and ``body``.

    ``body`` either continues the WITH list or is the final SELECT.
    """
    ctes = ",\n".join(_read(f).strip() for f in fragments)
    joiner = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes}{joiner}{body}"


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``."""
    text = _read(name)
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        return compose([f.strip() for f in first[len("-- with:") :].split(",") if f.strip()], rest)
    return text
