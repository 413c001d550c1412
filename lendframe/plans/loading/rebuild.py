"""Rebuild a validated store and its standard reports from raw tables in a single run."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import union_all
from lendframe.plans.loading.quarantine import quarantine_load
from lendframe.plans.reports import standard
from lendframe.plans.updates.nightly import PROGRESS_TABLE
from lendframe.schema import RECORD_SPECS
from lendframe.sources.store import ISSUED_IDS_TABLE, open_store, resolve_output_store
from lendframe.spec import TableProvider

# Report name -> (report function, column summed as its control total).
REPORTS = {
    "loans_by_genre": (standard.loans_by_genre, "loan_count"),
    "repeat_holders": (standard.repeat_holders, "hold_count"),
    "late_returns": (standard.late_returns, "days_late"),
    "catalogue": (standard.catalogue, "copy_count"),
}


def rebuild_tables_and_reports(tables: TableProvider) -> dict[str, DataFrame]:
    """Return the loaded tables, the quarantine table and standard reports on the loaded data."""
    loaded = quarantine_load(tables)
    return loaded | {
        name: build_report(loaded) for name, (build_report, _) in REPORTS.items()
    }


def compute_control_totals(outputs: TableProvider) -> DataFrame:
    """Return the row count of each table and report, and each report's control total."""
    total_exprs = dict.fromkeys(RECORD_SPECS, "bigint(NULL)")
    total_exprs |= {
        name: f"coalesce(sum({column}), 0)" for name, (_, column) in REPORTS.items()
    }
    return union_all(
        outputs[name].selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{total_expr} AS total",
        )
        for name, total_expr in total_exprs.items()
    )


def run_rebuild_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the entire store with freshly loaded tables and the four reports.

    Records rebuilt in place still include the feeds already applied to them, so the store retains
    its feed progress and its record of issued ids.
    """
    tables = open_store(spark, data_dir)
    store = resolve_output_store(tables, output_dir)
    retained_names = (PROGRESS_TABLE, ISSUED_IDS_TABLE) if store is tables else ()
    marks = {
        name: mark for name, mark in tables.marks.items() if name in retained_names
    }
    return compute_control_totals(
        store.publish(rebuild_tables_and_reports(tables), marks, reset=True)
    )
