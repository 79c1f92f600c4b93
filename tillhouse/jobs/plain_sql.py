"""Reference DuckDB SQL queries that the tests use to verify job output.

Each file in `sql/` is named after the result it computes. It may select from the input tables and from other
queries, which it declares as dependencies on its first line, e.g. `-- uses: stg_orders, fact_sales`.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses: "


def load_reference_sql(*extra_dirs: Path) -> dict[str, str]:
    """Return self-contained SQL statements keyed by name, with dependencies inlined as CTEs."""
    queries = {
        file.stem: file.read_text()
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for file in sql_dir.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = queries[name].partition("\n")[0]
        deps = (
            first_line.removeprefix(_USES_DIRECTIVE).split(", ")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            cte_name for dep in deps for cte_name in (*resolve_dependencies(dep), dep)
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} as (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        )
        return (
            f"with {ctes}\nselect * from (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_statement(name) for name in sorted(queries)}
