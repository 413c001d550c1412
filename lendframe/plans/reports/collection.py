"""Collection reports: availability, utilisation, title sort order and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.text import (
    CODE_POINT_ORDER,
    DICTIONARY_ORDER,
    collated_sort_order,
)
from lendframe.operators.intervals import compute_coverage
from lendframe.operators.joins import anti_join, summarize, union_all
from lendframe.operators.ordered import number_rows
from lendframe.operators.sampling import stratified_sample
from lendframe.plans.shared import (
    days_out,
    get_editions,
    open_loans,
    get_owned_copies,
    with_genre,
)
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, IS_ACTIVE
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def title_availability(tables: TableProvider) -> DataFrame:
    """Count each book's owned, on-loan, reserved and available copies, and its active holds."""
    facts = union_all(
        [
            tables["copies"].selectExpr(*COPY_KEY, "'owned' AS fact"),
            open_loans(tables).selectExpr(*COPY_KEY, "'out' AS fact"),
            tables["holds"].filter(IS_ACTIVE).selectExpr(*COPY_KEY, "'held' AS fact"),
        ]
    )
    per_copy = summarize(
        facts,
        COPY_KEY,
        is_owned="bool_or(fact = 'owned' AND copy_no IS NOT NULL)",
        is_out="bool_or(fact = 'out')",
        holds="count_if(fact = 'held')",
    )
    per_book = summarize(
        per_copy,
        ["isbn"],
        owned="count_if(is_owned)",
        on_loan="count_if(is_owned AND is_out)",
        reserved="count_if(is_owned AND NOT is_out AND holds > 0)",
        available="count_if(is_owned AND NOT is_out AND holds = 0)",
        active_holds="sum(holds)",
    )
    return get_editions(tables).join(per_book, "isbn", "left").fillna(0)


def copy_utilisation(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY, idle_days: int = 365
) -> DataFrame:
    """Count loans and days on loan per copy; flag copies not on loan in the last ``idle_days``."""
    loans = tables["loans"]
    counts = summarize(
        loans, COPY_KEY, loan_count="count(*)", last_loan_date="max(loan_date)"
    )
    usage = counts.join(
        compute_coverage(days_out(loans, policy), COPY_KEY), list(COPY_KEY), "left"
    )
    period_start = f"date_sub(DATE '{policy.today}', {idle_days - 1})"
    return (
        get_owned_copies(tables)
        .join(usage, list(COPY_KEY), "left")
        .selectExpr(
            *COPY_KEY,
            "coalesce(loan_count, 0) AS loan_count",
            "last_loan_date",
            "coalesce(days, 0) AS days_out",
            f"coalesce(end_day <= {period_start}, true) AS idle",
        )
    )


def collated_title_index(
    tables: TableProvider, collation: str = DICTIONARY_ORDER
) -> DataFrame:
    """Number editions by title, both under ``collation`` and in code point order."""
    index = get_editions(tables, "title")
    for position_col, sort_collation in (
        ("dictionary_position", collation),
        ("binary_position", CODE_POINT_ORDER),
    ):
        index = number_rows(
            index, [collated_sort_order("title", sort_collation), "isbn"], position_col
        )
    return index


def shelf_audit_sample(
    tables: TableProvider, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` copies not on loan, stratified by genre; ``seed`` varies the draw."""
    on_shelf = with_genre(
        anti_join(get_owned_copies(tables), open_loans(tables), COPY_KEY), tables
    )
    return stratified_sample(on_shelf, ["genre"], COPY_KEY, one_in, seed)


def run_title_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many copies of each book are owned, on loan, reserved and available."""
    return title_availability(open_store(spark, data_dir))


def run_copy_utilisation(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    idle_days: int = 365,
) -> DataFrame:
    """Count the days each copy has been on loan, and flag idle copies for withdrawal."""
    return copy_utilisation(open_store(spark, data_dir), policy, idle_days)


def run_collated_title_index(
    spark: SparkSession, data_dir: str, collation: str = DICTIONARY_ORDER
) -> DataFrame:
    """Number all titles in dictionary order, sorting by base letter before accent and case."""
    return collated_title_index(open_store(spark, data_dir), collation)


def run_shelf_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of the copies expected on the shelf, for an inventory audit."""
    return shelf_audit_sample(open_store(spark, data_dir), one_in, seed)
