"""The table interface used by jobs, independent of the storage backend."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class MissingTableError(LookupError):
    """The table, or the requested version, has never been committed."""


class TableExistsError(RuntimeError):
    """The table being created already exists."""


class LoadId(NamedTuple):
    """An idempotency key that makes a write safe to retry after an interruption.

    A table skips the write if it has committed the same `name` with this `step` or a later one.
    A batch load advances its step whenever more responses arrive for it; a stream does so once per micro-batch.
    """

    name: str
    step: int = 0


class Table(Protocol):
    """A table with atomic writes."""

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""

    def read(self) -> DataFrame:
        """Return the committed rows. Raises `MissingTableError` if the table does not exist."""

    def last_step(self, load_name: str) -> int | None:
        """Return the load's latest committed step, or `None` if there is none."""

    def create(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Create the table from `df`. Raises `TableExistsError` if it already exists."""

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append `df`, creating the table if it does not exist."""

    def overwrite(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Replace the table's data and schema with those of `df`."""
