"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from lendframe import open_store
from lendframe.jobs import find_jobs
from lendframe.plans.loading.validated import count_violations

JOBS = find_jobs()
# Jobs that consist of a single lazy query, so the full plan can be inspected without executing it.
SINGLE_QUERY_JOBS = [
    "loans_by_genre",
    "repeat_holders",
    "late_returns",
    "catalogue",
    "loan_quota",
    "hold_requires_loan",
    "check_business_key",
    "check_foreign_key",
    "loan_cap_history",
    "delete_impact",
    "circulation_rollup",
    "top_titles_per_genre",
    "shelf_audit_sample",
    "label_variants",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name):
        JOBS[name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_QUERY_JOBS)
def test_plan_has_no_broadcast_cartesian_product_single_partition_or_python_udf(
    plan_of, name
):
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan_of(name))


def test_loan_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("loans_by_genre")
    assert "GreaterThanOrEqual(loan_date,2021-01-01)" in plan
    assert "ReadSchema: struct<isbn:bigint,loan_date:date>" in plan


def test_loan_quota_pushes_down_open_loan_filter_and_limits_before_shuffle(plan_of):
    plan = plan_of("loan_quota")
    assert re.search(
        r"loans\.parquet\]\nPushedFilters: \[.*IsNull\(return_date\)", plan
    )
    assert "row_number(), 10, Partial" in plan


def test_validation_scans_loans_once_apart_from_open_loans(spark, sample_dir, capsys):
    count_violations(open_store(spark, sample_dir)).explain("formatted")
    assert capsys.readouterr().out.count("loans.parquet]") == 1


def test_each_foreign_key_check_shuffles_each_side_once(plan_of):
    assert len(re.findall(r"\) Exchange", plan_of("check_foreign_key"))) == 2 * 7
