"""Impact analysis for pending cascading deletes.

A cascade silently removes open loans and unpaid fines, so review this report before running one.
"""

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import lookup_join, summarize, union_all
from lendframe.schema import COPY_KEY, IS_OPEN, RECORD_SPECS
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

_COUNT_COLUMNS = ("copy_count", "link_count", "loan_count", "open_loans", "hold_count")


def delete_impact(tables: TableProvider, key_changes: DataFrame) -> DataFrame:
    """Report whether each deletion's row is ``found``, with totals for its dependent rows.

    Each deletion is evaluated independently of the others.
    """
    activity = union_all(
        [
            tables["loans"].selectExpr(
                "*", "1 AS loan_count", f"int({IS_OPEN}) AS open_loans"
            ),
            tables["holds"].selectExpr("*", "1 AS hold_count"),
        ]
    )
    author_links = tables["book_authors"].distinct().selectExpr("*", "1 AS link_count")
    owned_copies = tables["copies"].distinct().selectExpr("*", "1 AS copy_count")
    copy_totals = owned_copies.join(
        _sum_measures(activity, COPY_KEY), list(COPY_KEY), "left"
    )
    dependents_by_table = {
        "members": [activity],
        "authors": [author_links],
        "books": [copy_totals, author_links],
        "copies": [copy_totals],
    }

    previews = []
    for name, dependent_dfs in dependents_by_table.items():
        key = RECORD_SPECS[name].primary_key
        parents = tables[name].selectExpr(*key, "true AS found").distinct()
        parent_totals = parents.join(
            _sum_measures(union_all(dependent_dfs), key), list(key), "left"
        )
        deletions = key_changes.filter(f"kind = 'delete' AND target_table = '{name}'")
        previews.append(lookup_join(deletions, parent_totals, key))
    return union_all(previews).selectExpr(
        "change_id",
        "target_table",
        "found IS NOT NULL AS found",
        *(f"coalesce({column}, 0) AS {column}" for column in _COUNT_COLUMNS),
        "CAST(coalesce(amount_due, 0) AS DECIMAL(28, 2)) AS amount_due",
    )


def _sum_measures(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    measures = [name for name in (*_COUNT_COLUMNS, "amount_due") if name in df.columns]
    return summarize(df, key, **{name: f"sum({name})" for name in measures})


def run_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the copies, links, loans, holds and debt that each pending deletion would remove."""
    tables = open_store(spark, data_dir)
    return delete_impact(tables, tables["key_changes"])
