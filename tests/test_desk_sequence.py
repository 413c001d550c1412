"""Check the set-based desk jobs against a reference model that applies requests sequentially."""

import pytest

from lendframe import Policy, open_store
from lendframe.plans.desk.checkouts import run_checkout_batch_skip
from lendframe.plans.desk.holds import run_hold_batch_skip
from lendframe.plans.desk.replay import run_desk_replay
from lendframe.schema import RECORD_SPECS
from tests.support.background import precompute_in_background
from tests.support.desk_model import DeskModel
from tests.support.tables import multiset, table_multiset, index_by

JOBS = {
    "checkout": run_checkout_batch_skip,
    "hold": run_hold_batch_skip,
    "all": run_desk_replay,
}
POLICIES = {"sample": Policy(), "unruly": Policy(loan_cap=4, hold_cap=5)}


@pytest.fixture(scope="module")
def played(request, spark, strained, sample_dir, unruly_dir, tmp_path_factory):
    inputs = {"sample": (spark, sample_dir), "unruly": (strained, unruly_dir)}
    output_root = tmp_path_factory.mktemp("desk")

    def run_job(data, kind):
        session, input_dir = inputs[data]
        output_dir = str(output_root / f"{data}-{kind}")
        report = JOBS[kind](session, input_dir, output_dir, POLICIES[data])
        return (
            report,
            open_store(session, output_dir),
            DeskModel(input_dir, POLICIES[data]),
        )

    yield from precompute_in_background(request, run_job)


@pytest.mark.parametrize("data", POLICIES)
@pytest.mark.parametrize("kind", ["all"])
def test_replay_matches_sequential_model(played, data, kind):
    report, store, model = played(data=data, kind=kind)
    reasons = model.play()

    assert {None, "loan_cap", "copy_out", "hold_cap", "not_out", "dates"} <= set(
        reasons.values()
    )
    outcomes = {key: reason or "accepted" for key, reason in reasons.items()}
    assert index_by(report, "request_id", "outcome") == outcomes
    assert multiset(store["loans"]) == table_multiset("loans", model.rows["loans"])
    assert multiset(store["holds"]) == table_multiset("holds", model.rows["holds"])
    rejected = {key: reason for key, reason in reasons.items() if reason}
    assert index_by(store["refused_requests"], "request_id", "outcome") == rejected


@pytest.mark.parametrize("data", POLICIES)
@pytest.mark.parametrize("kind", ["checkout", "hold"])
def test_skip_mode_batch_insert_matches_sequential_model(played, data, kind):
    report, store, model = played(data=data, kind=kind)
    spec = RECORD_SPECS["loans" if kind == "checkout" else "holds"]
    max_id = max(row[spec.serial_id] for row in model.rows[spec.name])
    reasons = model.play(kind)
    ids = {
        key: None if reasons[key] else max_id + offset
        for offset, key in enumerate(reasons, 1)
    }

    assert index_by(report, "request_id", "reject_reason") == reasons
    assert index_by(report, "request_id", spec.serial_id) == ids
    expected_rows = [
        {**row, spec.serial_id: ids[row["request_id"]]} if "request_id" in row else row
        for row in model.rows[spec.name]
    ]
    assert multiset(store[spec.name]) == table_multiset(spec.name, expected_rows)
    rejected = {key: reason for key, reason in reasons.items() if reason}
    assert (
        index_by(store[f"rejected_{spec.name}"], "request_id", "reject_reason")
        == rejected
    )
