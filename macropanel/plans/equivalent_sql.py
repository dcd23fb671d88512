"""Equivalent DuckDB SQL for each job, used as its specification and as a reference in tests.

`sql/NAME.sql` corresponds to the job `NAME` and reads the input tables as views. A first line such
as `-- uses: daily_rates` declares CTE dependencies, which are files in `sql/shared` or other jobs.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(job_name: str) -> bool:
    """Return whether the job has a SQL equivalent. Model and sketch jobs do not."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def get_job_sql(job_name: str) -> str:
    """Build a self-contained query for the job, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def register_cte(name: str) -> None:
        directory = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
        sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                register_cte(dependency.strip())
        ctes.setdefault(name, sql)

    register_cte(job_name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {job_name}"
