"""Helpers to prepare desk requests for validation and turn validated requests into inserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lendframe.operators.changes import assign_ids, last_id, with_defaults
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS, LOANS, column_defaults
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append
from lendframe.spec import TableSpec

# The columns relevant to each kind of request.
COLUMNS_BY_KIND = {
    "checkout": LOANS.supplied_columns,
    "hold": HOLDS.supplied_columns,
    "return": [*COPY_KEY, "sent_date"],
}


def with_request_defaults(
    requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply defaults to omitted columns, using each request's ``sent_date`` as the current date."""
    with_sent_date = requests.selectExpr("*", "date(sent_at) AS sent_date")
    return with_defaults(
        with_sent_date, column_defaults(policy, "sent_date"), "omitted"
    ).drop("omitted")


def get_requests_by_kind(
    requests: DataFrame, kind: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the deduplicated requests of the given kind, with defaults applied."""
    filled = with_request_defaults(requests.filter(f"kind = '{kind}'"), policy)
    return filled.selectExpr("request_id", *COLUMNS_BY_KIND[kind]).distinct()


def insert_atomically(
    target: DataFrame, spec: TableSpec, validated: DataFrame
) -> Outcome:
    """Append the whole batch if no request has a ``reject_reason``; otherwise append nothing."""
    validated = materialize(validated)
    rejected = validated.filter(IS_REJECTED)
    committed = rejected.isEmpty()
    changes = {f"rejected_{spec.name}": rejected}
    if committed:
        max_id = last_id(target, spec.serial_id)
        changes[spec.name] = Append(
            target, assign_ids(validated, spec.serial_id, "request_id", max_id)
        )
    return Outcome(validated.withColumn("committed", lit(committed)), changes)


def insert_accepted(
    target: DataFrame, spec: TableSpec, validated: DataFrame
) -> Outcome:
    """Append the accepted requests. As with a database sequence, rejected ones consume an ID."""
    with_ids = assign_ids(
        validated, spec.serial_id, "request_id", last_id(target, spec.serial_id)
    )
    changes = {
        spec.name: Append(target, with_ids.filter(IS_ACCEPTED)),
        f"rejected_{spec.name}": with_ids.filter(IS_REJECTED).drop(spec.serial_id),
    }
    accepted_id = expr(f"IF({IS_ACCEPTED}, {spec.serial_id}, NULL)")
    return Outcome(with_ids.withColumn(spec.serial_id, accepted_id), changes)


def run_checkout_defaults(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply defaults to the columns omitted from checkout requests, preserving explicit nulls."""
    return get_requests_by_kind(
        open_store(spark, data_dir)["desk_requests"], "checkout", policy
    )
