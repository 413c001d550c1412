"""Insert loans and holds with statement-level atomicity, enforcing the lending rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_of, first_matching_label
from lendframe.operators.admission import admit_in_order, with_rejection_flags
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.changes import NO_ISSUED_IDS, IssuedIds, assign_ids, last_id
from lendframe.operators.constraints import with_orphan_flags
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
)
from lendframe.operators.ordered import number_rows
from lendframe.operators.quota import Limit
from lendframe.plans.desk import rules
from lendframe.plans.inserts.parsing import inserts_into
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS, IS_OPEN, LITERAL_ROWS, LOANS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append
from lendframe.spec import TableProvider, TableSpec


def insert_loans_and_holds(
    tables: TableProvider,
    policy: Policy = DEFAULT_POLICY,
    issued_ids: IssuedIds = NO_ISSUED_IDS,
) -> Outcome:
    """Apply statements in order of their first row. An invalid row rejects its own statement.

    Each row is validated against existing rows, previously accepted statements and earlier rows in
    its own statement. A rejected statement reserves no copy, key or id and counts toward no cap.
    Loans never depend on holds, so all loans are resolved first. Each hold is then checked against
    existing loans and those from earlier statements.
    """

    def validate_and_assign_ids(
        spec: TableSpec,
        df: DataFrame,
        reject_conditions: Mapping[str, str],
        *limits: Limit,
    ) -> DataFrame:
        validated = _with_reject_reasons(
            df, tables[spec.name], reject_conditions, limits
        )
        max_id = last_id(tables[spec.name], spec.serial_id, issued_ids)
        return assign_ids(validated, spec.serial_id, "turn", max_id, IS_ACCEPTED)

    loans, holds = map_concurrently(
        tables["loans"].sparkSession,
        lambda spec: _prepare_statement_rows(tables, spec, policy),
        [LOANS, HOLDS],
    )
    loan_limits = (
        rules.loan_cap(policy),
        rules.UNIQUE_LOAN_LIMIT,
        rules.COPY_OUT_LIMIT,
    )
    loans = validate_and_assign_ids(
        LOANS, loans, rules.CHECKOUT_REJECT_CONDITIONS, *loan_limits
    )

    existing_open_loans = prefilter_for_join(open_loans(tables), holds, COPY_KEY)
    all_open_loans = union_all(
        [existing_open_loans, loans.filter(f"{IS_ACCEPTED} AND {IS_OPEN}")]
    )
    copies_on_loan = summarize(
        all_open_loans,
        COPY_KEY,
        was_out="bool_or(statement IS NULL)",
        lent_by="min(statement)",
    )
    copy_out_expr = "(was_out OR lent_by < statement) IS TRUE AS copy_out"
    holds = lookup_join(holds, copies_on_loan, COPY_KEY).selectExpr(
        *holds.columns, copy_out_expr
    )
    holds = validate_and_assign_ids(
        HOLDS,
        holds,
        rules.HOLD_REJECT_CONDITIONS,
        rules.hold_cap(policy),
        rules.UNIQUE_HOLD_LIMIT,
    )

    results = union_all([loans, holds]).selectExpr(
        *LITERAL_ROWS.columns, "reject_reason", "coalesce(loan_id, hold_id) AS new_id"
    )
    changes = {
        "loans": Append(tables["loans"], loans.filter(IS_ACCEPTED)),
        "holds": Append(tables["holds"], holds.filter(IS_ACCEPTED)),
        "rejected_statements": results.filter(IS_REJECTED).drop("new_id"),
    }
    return Outcome(results.drop("column_names", "literals"), changes)


def _prepare_statement_rows(
    tables: TableProvider, spec: TableSpec, policy: Policy
) -> DataFrame:
    """Return a table's typed rows with orphan flags and ordering columns.

    ``statement`` is the first ``row_id`` of the row's statement; ``turn`` is the processing order.
    """
    parsed = materialize(inserts_into(spec, tables["literal_rows"], policy))
    with_statement = with_group_aggregates(
        parsed, ["statement_id"], statement="min(row_id)"
    )
    return number_rows(
        with_orphan_flags(with_statement, spec, tables), ["statement", "row_id"], "turn"
    )


def _with_reject_reasons(
    df: DataFrame,
    existing: DataFrame,
    reject_conditions: Mapping[str, str],
    limits: Sequence[Limit],
) -> DataFrame:
    reject_conditions = {"unreadable": "parse_fault IS NOT NULL", **reject_conditions}
    limit_names = {limit.name for limit in limits}
    has_row_error = any_of(
        condition
        for reason, condition in reject_conditions.items()
        if reason not in limit_names
    )
    df = materialize(
        with_group_aggregates(df, ["statement"], sound=f"NOT bool_or({has_row_error})")
    )
    rejections = admit_in_order(
        df, dict.fromkeys(limits, existing), "turn", "sound", "statement"
    )
    validated = materialize(
        with_rejection_flags(df, rejections).withColumn(
            "fault", first_matching_label(reject_conditions)
        )
    )
    return with_group_aggregates(
        validated, ["statement"], faults="count(fault)"
    ).selectExpr(
        *df.columns,
        "coalesce(fault, IF(faults > 0, 'statement', NULL)) AS reject_reason",
    )


def run_loan_hold_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert loans and holds under all lending rules; an invalid row rejects only its statement."""
    tables = open_store(spark, data_dir)
    return insert_loans_and_holds(tables, policy).publish(tables, output_dir)
