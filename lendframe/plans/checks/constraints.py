"""Data quality checks that list the violations of each type of declared constraint."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.constraints import (
    find_check_violations,
    find_domain_violations,
    key_violations,
    find_length_violations,
    find_null_violations,
    orphan_keys,
    find_unique_violations,
)
from lendframe.operators.joins import union_all
from lendframe.schema import (
    COPY_KEY,
    HOLD_BUSINESS_KEY,
    HOLD_STATUSES,
    HOLDS,
    LOAN_BUSINESS_KEY,
    LOANS,
    MEMBERS,
    ONE_OPEN_LOAN,
    RECORD_SPECS,
)
from lendframe.sources.buckets import open_records, query_per_key
from lendframe.sources.store import open_store
from lendframe.spec import ForeignKey, TableProvider, TableSpec


def find_missing_values(tables: TableProvider) -> DataFrame:
    """Return nulls in required columns, by table and row. Empty strings are not missing values."""
    return union_all(
        find_null_violations(tables[spec.name], spec.required).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.primary_key[0]} AS row_id",
            "column_name",
        )
        for spec in RECORD_SPECS.values()
        if spec.required
    ).distinct()


def find_primary_key_violations(tables: TableProvider) -> DataFrame:
    """Return primary key values that contain a null or are duplicated, across all tables."""

    def find_violations(spec: TableSpec) -> DataFrame:
        key = spec.primary_key
        return query_per_key(
            tables, spec.name, key, partial(key_violations, key=key)
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            *_key_pair_exprs(key),
            "problem",
            "row_count",
        )

    return union_all(map(find_violations, RECORD_SPECS.values()))


def find_duplicate_business_keys(tables: TableProvider) -> DataFrame:
    """Return loans and holds whose business key (copy, member, date) is duplicated in their table."""
    return union_all(
        find_unique_violations(tables[spec.name], key, spec.serial_id).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.serial_id} AS row_id",
            "first_id",
            "row_count AS group_size",
        )
        for spec, key in ((LOANS, LOAN_BUSINESS_KEY), (HOLDS, HOLD_BUSINESS_KEY))
    )


def find_conflicting_open_loans(tables: TableProvider) -> DataFrame:
    """Return open loans whose copy has another open loan."""
    conflicts = find_unique_violations(tables["loans"], ONE_OPEN_LOAN, "loan_id")
    return conflicts.selectExpr("loan_id", *COPY_KEY, "row_count AS open_count")


def find_foreign_key_violations(tables: TableProvider) -> DataFrame:
    """Return the values of each foreign key that are missing from its parent table."""

    def find_violations(child_table: str, key: ForeignKey) -> DataFrame:
        find_orphans = partial(orphan_keys, parent=tables[key.parent], keys=key.columns)
        return query_per_key(tables, child_table, key.columns, find_orphans).selectExpr(
            f"'{child_table}' AS child_table",
            f"'{key.parent}' AS parent_table",
            *_key_pair_exprs(key.columns),
            "row_count",
        )

    return union_all(
        find_violations(name, key)
        for name in RECORD_SPECS
        for key in RECORD_SPECS[name].foreign_keys
    )


def find_invalid_loan_dates(tables: TableProvider) -> DataFrame:
    """Return due and return dates that are not after the loan date, including same-day returns."""
    unpivoted_dates = find_check_violations(
        tables["loans"], LOANS.checks["dates"]
    ).unpivot(
        ["loan_id", "loan_date"], ["due_date", "return_date"], "column_name", "day"
    )
    return find_check_violations(unpivoted_dates, "day > loan_date").selectExpr(
        "loan_id", "column_name", "datediff(day, loan_date) AS days_after_loan"
    )


def find_invalid_hold_statuses(tables: TableProvider) -> DataFrame:
    """Return holds whose status is non-null and does not exactly match an allowed value."""
    return find_domain_violations(tables["holds"], "status", HOLD_STATUSES).select(
        "hold_id", "status"
    )


def find_overlong_postal_codes(tables: TableProvider) -> DataFrame:
    """Return overlong postal codes, labeled ``cut`` if the excess is all spaces, else ``reject``."""
    violations = find_length_violations(
        tables["members"], "postal_code", MEMBERS.max_lengths["postal_code"]
    )
    verdict_expr = "IF(kept_value IS NULL, 'reject', 'cut') AS verdict"
    return violations.selectExpr("member_id", "postal_code", verdict_expr, "kept_value")


def _key_pair_exprs(key: Sequence[str]) -> list[str]:
    second_key_expr = key[1] if len(key) > 1 else "bigint(NULL)"
    return [f"{key[0]} AS key_1", f"{second_key_expr} AS key_2"]


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing value in a required column of members, books and authors."""
    return find_missing_values(open_store(spark, data_dir))


def run_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary key values that contain a null or are duplicated."""
    return find_primary_key_violations(open_records(spark, data_dir))


def run_check_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans and holds for the same copy, member and date."""
    return find_duplicate_business_keys(open_records(spark, data_dir))


def run_check_one_open_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies that have more than one open loan."""
    return find_conflicting_open_loans(open_records(spark, data_dir))


def run_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values that have no parent row."""
    return find_foreign_key_violations(open_records(spark, data_dir))


def run_check_loan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans that are due or returned on or before their loan date."""
    return find_invalid_loan_dates(open_store(spark, data_dir))


def run_check_hold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List holds whose status is not an allowed value."""
    return find_invalid_hold_statuses(open_store(spark, data_dir))


def run_check_postal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes over the length limit, distinguishing trailing spaces from real overflow."""
    return find_overlong_postal_codes(open_store(spark, data_dir))
