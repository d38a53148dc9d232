"""Reference SQL definitions of the queries.

Each package stores its definitions in its ``sql`` directory. They use the DuckDB dialect and read views named after
the crawl tables. They favour clarity over performance, and the tests validate the Spark queries against them.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the self-contained SQL for ``<package>/<statement>``.

    Dependencies declared in a ``-- uses:`` line are loaded recursively and prepended as common table expressions.
    """
    package, statement = name.split("/")
    sql = (files(f"catalogwatch.{package}") / "sql" / f"{statement}.sql").read_text(
        encoding="utf-8"
    )
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(sql)
        for dependency in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency.split('/')[1]} AS (\n{load_sql_definition(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
