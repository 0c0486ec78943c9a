"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries in the `sql` directories next to the jobs are deliberately brute force: they compare all
page pairs and sort entire tables. This keeps them easy to review, and the tests validate job output
against them.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}
RELATION_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)", re.IGNORECASE)


def build_query(name: str) -> str:
    """Build the reference query for a job, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        body = SQL_FILES[relation].read_text(encoding="utf-8")
        for dependency in RELATION_PATTERN.findall(re.sub("--.*", "", body)):
            if (
                dependency in SQL_FILES
                and dependency != relation
                and dependency not in ctes
            ):
                add_cte(dependency)
        ctes[relation] = body

    add_cte(name)
    cte_sql = ",\n".join(
        f"{table} as materialized (\n{body})" for table, body in ctes.items()
    )
    return f"with {cte_sql}\nselect * from {name}"
