"""Anonymize reading history while retaining every loan and hold for circulation statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendframe.functions.conditions import first_matching_label
from lendframe.operators.joins import summarize, union_all
from lendframe.plans.outcome import Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Patch, Update
from lendframe.spec import TableProvider


def purge_reading_history(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY, keep_days: int = 365
) -> Outcome:
    """Null out ``member_id`` on settled rows older than ``keep_days`` and report per member id.

    A loan is settled once returned with nothing owed, and a hold once cancelled or fulfilled.
    A member whose rows are all unlinked by the purge is ``removed``. The report and its
    intermediate files contain only per-member counts, never the underlying rows.
    """
    cutoff = f"DATE '{policy.today - timedelta(days=keep_days)}'"
    expiry_conditions = {
        "loans": f"return_date < {cutoff} AND amount_due = 0",
        "holds": f"hold_date < {cutoff} AND status IN ('cancelled', 'fulfilled')",
    }
    member_refs = [tables["members"].selectExpr("member_id", "true AS is_member")]
    count_exprs = {}
    for name, condition in expiry_conditions.items():
        member_refs.append(
            tables[name].selectExpr("member_id", f"({condition}) IS TRUE AS {name}_go")
        )
        count_exprs[f"{name}_unlinked"] = f"count_if({name}_go)"
        count_exprs[f"{name}_kept"] = f"count_if(NOT {name}_go)"
    linked_df = union_all(member_refs).filter("member_id IS NOT NULL")
    totals_df = summarize(
        linked_df, ["member_id"], is_member="count(is_member) > 0", **count_exprs
    )
    outcome_conditions = {
        "unknown": "NOT is_member",
        "removed": "loans_unlinked + holds_unlinked > 0 AND loans_kept + holds_kept = 0",
    }
    outcome_col = first_matching_label(outcome_conditions, "kept").alias("outcome")
    report = materialize(totals_df.select("member_id", outcome_col, *count_exprs))

    unlink_assignments = {"member_id": lit(None)}
    changes = {
        name: Update(
            tables[name], f"{condition} AND member_id IS NOT NULL", unlink_assignments
        )
        for name, condition in expiry_conditions.items()
    }
    removed_ids = report.filter("outcome = 'removed'").select("member_id")
    return Outcome(
        report, {"members": Patch(tables["members"], removed_ids), **changes}
    )


def run_reading_history_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    keep_days: int = 365,
) -> DataFrame:
    """Unlink old, settled loans and holds from their members, and remove members left with none.

    The input files and earlier store versions retain the links until you delete them.
    """
    tables = open_store(spark, data_dir)
    return purge_reading_history(tables, policy, keep_days).publish(tables, output_dir)
