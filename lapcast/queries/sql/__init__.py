"""What the queries compute, stated independently in plain SQL for DuckDB. The tests compare the two.

``<name>.sql`` reads the landed tables as views, and the results of other files that its ``-- uses:`` line names.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """The files that ``sql`` reads directly or through others, each after those that it reads itself."""
    direct = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    return list(
        dict.fromkeys(
            each
            for name in direct
            for each in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """``sql`` as one statement over the landed tables alone."""
    steps = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {steps}\nSELECT * FROM (\n{sql})" if steps else sql


def load_statement(name: str) -> str:
    """The standalone SQL of the query ``name``."""
    return inline_dependencies(_read_sql(name))
