"""Reference implementations of the built-in queries in plain DuckDB SQL.

The statements in ``sql/`` are written for clarity rather than scale and share no code with the Spark jobs. They serve
as an executable specification: the tests run both over the same tables and compare every row.

Three preprocessor directives keep the files short:

- A line ``-- uses: a, b`` includes other statements as CTEs.
- ``@rule(x)`` expands to ``sql/rules/<rule>.sql`` with ``x`` substituted for ``$value``.
- ``@name[other]`` expands to the statement ``name`` with the rows of ``other`` as its history, instead of all attempts.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("reachline.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_RULE_MACRO_PATTERN = re.compile(r"@(\w+)\((\w+)\)")
_HISTORY_OVERRIDE_PATTERN = re.compile(r"@(\w+)\[(\w+)\]")


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()


def _expand_macros(sql: str) -> str:
    sql = _RULE_MACRO_PATTERN.sub(
        lambda match: f"({_expand_macros(_read_sql(f'rules/{match[1]}').replace('$value', match[2]))})",
        sql,
    )
    return _HISTORY_OVERRIDE_PATTERN.sub(
        lambda match: f"({build_statement(match[1], history=match[2])})", sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Those that depend on a model fit, sketch or file format do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str, history: str | None = None) -> str:
    """Build the full SQL statement for a query, over views named after the tables of a data folder."""
    ctes = {
        cte: _expand_macros(_read_sql(cte))
        for cte in (*_resolve_dependencies(name), name)
    }
    if history:
        ctes["history"] = build_statement(history)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql}\n)" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
