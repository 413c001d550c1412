"""Table declarations: column types and the constraints that Parquet cannot enforce.

Conditions are Spark SQL expressions over the table's own columns. As in SQL, a check that
evaluates to null passes, and a key with a null column is exempt from unique and foreign key
constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


class TableProvider(Protocol):
    """Any object that maps a table name to a DataFrame, such as a dict or a store."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``, using the same column names."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on ``columns`` among the rows matching ``where``."""

    name: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints. ``serial_id`` names a generated primary key."""

    name: str
    columns: Mapping[str, DataType]
    primary_key: tuple[str, ...] = ()
    serial_id: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every field is nullable so invalid rows can be read and reported."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def not_null_columns(self) -> list[str]:
        return [*self.primary_key, *self.required]

    @property
    def supplied_columns(self) -> list[str]:
        """The insertable columns: all except the serial id."""
        return [name for name in self.columns if name != self.serial_id]


DataModel = Mapping[str, TableSpec]


def group_by_dependency_level(model: DataModel) -> list[list[TableSpec]]:
    """Group tables in topological order, so that each table's parents are in earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [key.parent for key in spec.foreign_keys]
            for name, spec in model.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([model[name] for name in ready])
        sorter.done(*ready)
    return levels


def get_parent_table_names(model: DataModel) -> set[str]:
    """Return the names of the tables referenced by a foreign key."""
    return {key.parent for spec in model.values() for key in spec.foreign_keys}
