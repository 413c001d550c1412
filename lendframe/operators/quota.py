"""Capacity and uniqueness checks on an ordered batch, when the rows that use a slot are known."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendframe.functions.conditions import all_present
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.joins import lookup_join, semi_join, summarize, union_all
from lendframe.operators.ordered import top_n_per_group


@dataclass(frozen=True)
class Limit:
    """A limit of ``capacity`` slots per value of ``key``. A unique constraint has capacity 1.

    Rows matching ``takes`` occupy a slot. Rows matching ``tested`` are rejected when no slot is
    free, whether or not they would occupy one. Keys containing a null are unlimited.
    ``until`` is the sequence number after which a row releases its slot, or null if it never does;
    limits that set it require :func:`lendframe.operators.admission.admit_in_order`.
    """

    name: str
    key: tuple[str, ...]
    capacity: int = 1
    takes: str = "true"
    tested: str = "true"
    until: str = "NULL"

    def occupants(self, df: DataFrame) -> DataFrame:
        """Return the rows that occupy a slot."""
        return df.filter(f"({self.takes}) AND {all_present(self.key)}")

    def stored_rivals(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored rows that may conflict with the batch.

        If the limit covers the table's full history, it is always filtered to the batch's keys.
        The filter uses a key hash, which is cheaper to join on; false positives are harmless.
        """
        occupants = self.occupants(stored)
        if self.takes != "true":
            return prefilter_for_join(occupants, batch, self.key)
        dtypes = dict(stored.dtypes)
        key_exprs = ", ".join(f"CAST({name} AS {dtypes[name]})" for name in self.key)
        hashed_dfs = [
            df.selectExpr("*", f"xxhash64({key_exprs}) AS _hash")
            for df in (occupants, batch)
        ]
        return semi_join(*hashed_dfs, ["_hash"]).drop("_hash")


def with_used_slots(
    batch: DataFrame, stored: DataFrame, limit: Limit, order_by: str, output_column: str
) -> DataFrame:
    """Add the number of slots already occupied by stored rows and earlier rows in the batch.

    An earlier row counts only if it acquired a slot itself. ``order_by`` must be unique.
    """
    usage = _compute_usage(batch, limit.stored_rivals(stored, batch), limit, order_by)
    used_slots = _used_slots_expr(limit, order_by)
    return lookup_join(batch, usage, limit.key).selectExpr(
        *batch.columns, f"{used_slots} AS {output_column}"
    )


def with_limit_reached_flags(
    batch: DataFrame,
    stored: DataFrame,
    limits: Sequence[Limit],
    order_by: str,
    counted: str | DataFrame = "true",
) -> DataFrame:
    """Add a flag named after each limit, true if the row matches ``tested`` and no slot is free.

    Slots are occupied by stored rows and by earlier batch rows matching ``counted``, which may be
    either a SQL predicate or a DataFrame of the already filtered rows.
    """
    counted_df = batch.filter(counted) if isinstance(counted, str) else counted
    flagged = batch
    for limit in limits:
        usage = _compute_usage(
            counted_df, limit.stored_rivals(stored, batch), limit, order_by
        )
        usage = usage.filter(f"_stored + size(_turns) >= {limit.capacity}")
        limit_reached = f"({limit.tested}) IS TRUE AND {_used_slots_expr(limit, order_by)} >= {limit.capacity}"
        flagged = lookup_join(flagged, usage, limit.key).selectExpr(
            *flagged.columns, f"{limit_reached} AS {limit.name}"
        )
    return flagged


def _compute_usage(
    batch: DataFrame, stored_occupants: DataFrame, limit: Limit, order_by: str
) -> DataFrame:
    """Per key, count stored occupants and collect the earliest batch occupants' sequence numbers.

    Only the first ``capacity`` rows can acquire a slot, so even a hot key reduces to one small row.
    """
    batch_occupants = limit.occupants(batch).selectExpr(
        *limit.key, f"{order_by} AS _turn"
    )
    seq_nums_expr = "array(min(_turn))"
    if limit.capacity > 1:
        batch_occupants = top_n_per_group(
            batch_occupants, limit.key, ["_turn"], limit.capacity, "_place"
        )
        seq_nums_expr = "collect_list(_turn)"
    all_occupants = union_all(
        [batch_occupants, stored_occupants.selectExpr(*limit.key)]
    )
    return summarize(
        all_occupants,
        limit.key,
        _stored="count_if(_turn IS NULL)",
        _turns=seq_nums_expr,
    )


def _used_slots_expr(limit: Limit, order_by: str) -> str:
    preceding_count = f"array_size(filter(_turns, turn -> turn < {order_by}))"
    return f"coalesce(_stored + least({preceding_count}, greatest({limit.capacity} - _stored, 0)), 0)"
