"""Atomic load: no table is loaded if any row violates a validation rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendframe.operators.changes import truncate_text_columns
from lendframe.operators.constraints import count_rule_violations
from lendframe.operators.joins import summarize, union_all, with_match_flag
from lendframe.operators.quota import with_limit_reached_flags
from lendframe.plans.desk.rules import HOLD_REJECT_CONDITIONS, hold_cap, loan_cap
from lendframe.plans.inserts.bulk import literal_load
from lendframe.plans.outcome import Outcome
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS, IS_ACTIVE, RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def count_violations(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the invalid rows per table and rule, including rules with no violations.

    Lending rules count the rows that the circulation desk would have rejected if they had been
    entered in ID order. Loans are scanned twice: once to get the open loans for those rules, and
    once in full to evaluate all rules in a single pass.
    """
    active_loans = materialize(open_loans(tables))
    active_holds = tables["holds"].filter(IS_ACTIVE)
    caps = {
        "loans": (loan_cap(policy), active_loans),
        "holds": (hold_cap(policy), active_holds),
    }
    counts = []
    for name, spec in RECORD_SPECS.items():
        df, extra_checks = tables[name], {}
        if name in caps:
            cap, active_rows = caps[name]
            df = with_limit_reached_flags(
                df, df.limit(0), [cap], spec.serial_id, active_rows
            )
            extra_checks["cap"] = cap.name
        if spec is HOLDS:
            df = with_match_flag(df, active_loans, COPY_KEY, "copy_out")
            extra_checks["not_out"] = HOLD_REJECT_CONDITIONS["not_out"]
        violations = count_rule_violations(df, spec, tables, extra_checks)
        counts.append(violations.withColumn("table_name", lit(name)))
    return summarize(
        union_all(counts), ["table_name", "rule_name"], bad_rows="sum(bad_rows)"
    )


def validated_load(tables: TableProvider, policy: Policy = DEFAULT_POLICY) -> Outcome:
    """Return the violation report, plus all seven tables if there are no violations."""
    return _commit_if_valid(tables, count_violations(tables, policy))


def seed_load(literal_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> Outcome:
    """Seed a new library from insert rows in a single transaction, enforcing all rules.

    The report matches that of ``validated_load``, with an extra row counting unparseable input.
    """
    parsed = literal_load(literal_rows, policy)
    typed_dfs = [parsed.changes[name] for name in RECORD_SPECS]
    tables = dict(
        zip(
            RECORD_SPECS,
            map_concurrently(literal_rows.sparkSession, materialize, typed_dfs),
        )
    )
    parse_errors = parsed.changes["quarantined_inserts"].selectExpr(
        "'literal_rows' AS table_name",
        "'readable' AS rule_name",
        "count(*) AS bad_rows",
    )
    return _commit_if_valid(
        tables, count_violations(tables, policy).unionByName(parse_errors)
    )


def _commit_if_valid(tables: TableProvider, violations: DataFrame) -> Outcome:
    counts = materialize(violations)
    is_valid = counts.filter("bad_rows > 0").isEmpty()
    report = counts.withColumn("committed", lit(is_valid))
    changes = {"violations": report}
    if is_valid:
        changes |= {
            name: truncate_text_columns(tables[name], spec)
            for name, spec in RECORD_SPECS.items()
        }
    return Outcome(report, changes)


def run_validated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load all seven tables if validation passes, and report the violation count per rule."""
    tables = open_store(spark, data_dir)
    return validated_load(tables, policy).publish(tables, output_dir)


def run_seed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Atomically seed a library from raw text insert rows, enforcing all rules."""
    tables = open_store(spark, data_dir)
    return seed_load(tables["literal_rows"], policy).publish(tables, output_dir)
