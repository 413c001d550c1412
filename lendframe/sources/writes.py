"""Types that describe changes to a table. A plain DataFrame overwrites the whole table."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lendframe.operators.changes import (
    append,
    update_where,
    filter_by_keys,
    exclude_keys,
    exclude_keys_single_scan,
)


@dataclass(frozen=True)
class Write:
    """Rows to publish, with their partitioning and write mode.

    Output is partitioned by the column ``partition_by``, or by whether the predicate ``split_by``
    is true. With ``keep_stored``, existing rows are retained, except in the partitions whose
    values are listed in ``replacing`` and in the folders listed in ``dropping``.
    """

    rows: DataFrame
    partition_by: str | None = None
    split_by: str | None = None
    keep_stored: bool = False
    replacing: Collection[object] = ()
    dropping: Collection[str] = ()


def added(df: DataFrame) -> Write:
    """Return a write that adds ``df`` to an append-only table."""
    return Write(df, keep_stored=True)


@dataclass(frozen=True)
class Append:
    """An append to a table. A store that already contains ``stored`` writes only ``added``."""

    stored: DataFrame
    added: DataFrame

    @property
    def rows(self) -> DataFrame:
        return append(self.stored, self.added)


@dataclass(frozen=True)
class Replace:
    """A selective overwrite that replaces the rows matching ``where`` with ``added``.

    A store keeps matching rows in a separate partition. After the first write it writes only
    ``added``, so updating the few open loans does not rewrite years of returned loans.
    """

    stored: DataFrame
    where: str
    added: DataFrame

    @property
    def rows(self) -> DataFrame:
        return append(self.stored.filter(f"({self.where}) IS NOT TRUE"), self.added)


@dataclass(frozen=True)
class PartialRewrite(ABC):
    """A row-level change. A store that contains ``stored`` rewrites only the affected folders."""

    stored: DataFrame

    @abstractmethod
    def touched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that this change updates or deletes."""

    @abstractmethod
    def applied_to(self, df: DataFrame) -> DataFrame:
        """Apply the change to a subset of the stored rows that includes every affected row."""

    @property
    def rows(self) -> DataFrame:
        return self.applied_to(self.stored)


@dataclass(frozen=True)
class Patch(PartialRewrite):
    """A change that deletes rows whose key is in ``removed`` and inserts ``added``, if given."""

    removed: DataFrame
    added: DataFrame | None = None

    def touched(self, df: DataFrame) -> DataFrame:
        return filter_by_keys(df, self.removed)

    def applied_to(self, df: DataFrame) -> DataFrame:
        retained_df = exclude_keys(df, self.removed)
        return retained_df if self.added is None else append(retained_df, self.added)

    def applied_to_narrowed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`applied_to`, for rows filtered from a large table, scanning it only once."""
        retained_df = exclude_keys_single_scan(df, self.removed)
        return retained_df if self.added is None else append(retained_df, self.added)

    def followed_by(self, next_patch: "Patch") -> "Patch":
        """Return a single patch equivalent to applying this patch and then ``next_patch``."""
        added_df = (
            None if self.added is None else self.added.select(*self.stored.columns)
        )
        combined_df = (
            next_patch.added if added_df is None else next_patch.applied_to(added_df)
        )
        return Patch(
            self.stored, self.removed.unionByName(next_patch.removed), combined_df
        )


@dataclass(frozen=True, kw_only=True)
class SplitPatch(Patch):
    """A patch of a table already split into deletion candidates (``near``) and the rest (``far``).

    This avoids a second scan to find the candidates when the whole table is written.
    """

    near: DataFrame
    far: DataFrame

    def applied_to(self, df: DataFrame) -> DataFrame:
        if df is self.stored:
            return append(self.far, super().applied_to(self.near))
        return super().applied_to(df)


@dataclass(frozen=True)
class Update(PartialRewrite):
    """A change that applies ``assignments`` to the rows matching ``where``."""

    where: str
    assignments: Mapping[str, Column]

    def touched(self, df: DataFrame) -> DataFrame:
        return df.filter(self.where)

    def applied_to(self, df: DataFrame) -> DataFrame:
        return update_where(df, self.where, self.assignments)


Change = DataFrame | Write | Append | Replace | PartialRewrite
Changes = Mapping[str, Change]
