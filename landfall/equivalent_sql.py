"""The same results as plain DuckDB SQL over the input tables, to read and to test against.

The statements lie in a ``sql`` folder beside the jobs, each named after the job it describes.
"""

from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(job: Callable) -> str | None:
    """The SQL that states what ``job`` returns; None where SQL cannot state it."""
    package = job.__module__.rpartition(".")[0]
    statement = files(package) / "sql" / f"{job.__name__}.sql"
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
