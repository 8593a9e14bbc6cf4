"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify job output.

Each job's query is stored at `sql/<job name>.sql` in the job's package. It reads the input tables as
views and may use the definitions in `shared.sql`.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame


def with_shared_definitions(query: str) -> str:
    """Build a complete SQL statement by prepending the shared definitions to `query`."""
    shared_sql = (files(__name__) / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"


def get_job_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return a job's complete reference query, or `None` if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if (
        package
        and (sql_file := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return with_shared_definitions(sql_file.read_text(encoding="utf-8"))
    return None
