"""The result of a job that modifies tables, before its changes are written."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendframe.sources.store import Store, resolve_output_store
from lendframe.sources.writes import Changes

IS_ACCEPTED = "reject_reason IS NULL"
IS_REJECTED = "reject_reason IS NOT NULL"


@dataclass(frozen=True)
class Outcome:
    """A ``report`` on how the input was processed, and the pending table ``changes``."""

    report: DataFrame
    changes: Changes

    def publish(self, source: Store, output_dir: str | None) -> DataFrame:
        """Publish all changes in a single commit and return the report."""
        resolve_output_store(source, output_dir).publish(self.changes)
        return self.report
