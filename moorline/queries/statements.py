"""Reference DuckDB queries for validating job output on small datasets.

Each ``.sql`` file holds one ``SELECT`` that favours readability over performance. It may reference
archive tables and any other file by name, and call ``km(lat1, lon1, lat2, lon2)`` for a distance.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_DISTANCE_CALL = re.compile(r"\bkm\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)")
_DISTANCE = (
    r"(CASE WHEN \1 + \2 + \3 + \4 IS NOT NULL THEN 12742 * asin(sqrt(least(1, "
    r"sin(radians(\3 - \1) / 2) ** 2 "
    r"+ cos(radians(\1)) * cos(radians(\3)) * sin(radians(\4 - \2) / 2) ** 2))) END)"
)
_OVER_OTHER_REPORTS = re.compile(r"\b(\w+) OVER REPORTS (\w+)")


def statement_names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return expand_statement(_SQL_FILES[name].read_text())


def expand_statement(query: str, reports: str = "ais_reports") -> str:
    """Make a ``SELECT`` self-contained by inlining its dependencies as CTEs.

    ``<name> OVER REPORTS <other>`` expands to ``name`` computed from the rows of ``other``
    instead of the archived reports.
    """
    ctes: dict[str, str] = {}

    def expand_over_reports(match: re.Match) -> str:
        target_sql, source_sql = (
            _SQL_FILES[name].read_text() for name in match.groups()
        )
        return f"({expand_statement(target_sql, reports=f'({expand_statement(source_sql, reports)})')})"

    def resolve(sql: str) -> str:
        for name in _TABLE_REFERENCE.findall(_OVER_OTHER_REPORTS.sub("()", sql)):
            if name in _SQL_FILES and name not in ctes:
                ctes[name] = resolve(_SQL_FILES[name].read_text())
        sql = _DISTANCE_CALL.sub(_DISTANCE, sql).replace(
            "FROM ais_reports", f"FROM {reports}"
        )
        return _OVER_OTHER_REPORTS.sub(expand_over_reports, sql)

    body = resolve(query)
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{body})" if clauses else body
