"""Merging of duplicate member accounts."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import all_present, first_matching_label
from lendframe.operators.cascade import cascade_key_updates
from lendframe.operators.joins import lookup_join, summarize, union_all, with_match_flag
from lendframe.plans.discovery.duplicates import cluster_duplicate_members
from lendframe.plans.outcome import Outcome
from lendframe.plans.updates.keys import build_rekey_patches
from lendframe.schema import COPY_KEY, RECORD_SPECS
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Patch
from lendframe.spec import TableProvider


def merge_members(tables: TableProvider, clusters: DataFrame) -> Outcome:
    """Reassign each duplicate member's loans and holds to its ``cluster_id``, and delete it.

    An entire cluster is rejected if two of its members both have a loan, or both have a hold, for
    the same copy on the same day, since merging would create a duplicate business key. No cap
    applies and no amount changes.
    """
    clusters = materialize(clusters.select("member_id", "cluster_id"))
    activity = union_all(
        [
            tables["loans"].selectExpr("*", "true AS is_loan", "loan_date AS day"),
            tables["holds"].selectExpr("*", "false AS is_loan", "hold_date AS day"),
        ]
    ).select("member_id", "is_loan", *COPY_KEY, "day", "amount_due")
    activity = materialize(lookup_join(activity, clusters, ["member_id"], "inner"))
    business_key = ["cluster_id", "is_loan", *COPY_KEY, "day"]
    keyed_activity = activity.filter(all_present(business_key))
    conflict_flags = summarize(
        keyed_activity, business_key, clash="min(member_id) < max(member_id)"
    )
    outcome = first_matching_label(
        {"refused": "refused", "kept": "member_id = cluster_id"}, "merged"
    )
    flagged = with_match_flag(
        clusters, conflict_flags.filter("clash"), ["cluster_id"], "refused"
    )
    decisions = materialize(
        flagged.select("member_id", "cluster_id", outcome.alias("outcome"))
    )

    merged = decisions.filter("outcome = 'merged'")
    id_mapping = merged.selectExpr("member_id", "cluster_id AS new_member_id")
    changes = {
        **build_rekey_patches(
            tables, cascade_key_updates(tables, RECORD_SPECS, "members", id_mapping)
        ),
        "members": Patch(tables["members"], id_mapping.select("member_id")),
        "merged_members": id_mapping,
        "refused_merges": decisions.filter("outcome = 'refused'"),
    }
    account_totals = summarize(
        lookup_join(activity, id_mapping, ["member_id"]).selectExpr(
            "coalesce(new_member_id, member_id) AS member_id", "is_loan", "amount_due"
        ),
        ["member_id"],
        loan_count="count_if(is_loan)",
        hold_count="count_if(NOT is_loan)",
        balance="sum(amount_due)",
    )
    return Outcome(
        decisions.join(account_totals, "member_id", "left").fillna(0), changes
    )


def run_member_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate accounts into the oldest, keeping all loans, holds and debts."""
    tables = open_store(spark, data_dir)
    return merge_members(tables, cluster_duplicate_members(tables["members"])).publish(
        tables, output_dir
    )
