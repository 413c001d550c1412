"""Tests for inserting loans and holds with statement-level atomicity."""

import random
from collections import defaultdict
from copy import deepcopy

from lendframe import Policy, open_store
from lendframe.plans.inserts.statements import run_loan_hold_statements
from lendframe.schema import RECORD_SPECS
from tests.support.desk_model import DeskModel
from tests.support.tables import (
    multiset,
    table_multiset,
    index_by,
    copy,
    day,
    hold,
    literal_rows,
    loan,
    member,
)


def make_statement_rows(*inserts: tuple[int, str, dict]) -> list[dict]:
    rows = literal_rows(
        (
            table,
            {
                name: None if value is None else str(value)
                for name, value in values.items()
            },
        )
        for _, table, values in inserts
    )
    return [
        {**row, "statement_id": statement_id}
        for row, (statement_id, _, _) in zip(rows, inserts)
    ]


def of(copy_no, member_id, **values) -> dict:
    return {**copy(1, copy_no), "member_id": member_id, **values}


def test_invalid_row_rejects_only_its_own_statement(spark, library, tmp_path):
    cases = [
        (1, "loans", of(0, 2), "copy_out", None),
        (2, "loans", of(20, 1), "loan_cap", None),
        (3, "holds", of(5, 2), "hold_cap", None),
        (4, "loans", of(21, 3), "statement", None),
        (5, "holds", of(21, 3), "not_out", None),
        (6, "loans", of(21, 2), None, 10),
        (7, "holds", of(22, 3), None, 3),
        (4, "loans", of(21, 3), "business_key", None),
        (8, "loans", of(22, 3), "copy_out", None),
        (6, "loans", of(22, 2), None, 11),
        (6, "holds", of(0, 3), "statement", None),
        (6, "holds", of(1, 3, status="lost"), "unreadable", None),
        (9, "loans", of(None, None, due_date=None), None, 12),
    ]
    tables = library(
        members=map(member, (1, 2, 3)),
        copies=[copy(1, n) for n in range(30)],
        loans=[loan(n, copy_no=n) for n in range(10)],
        holds=[hold(n, copy_no=n, member_id=2) for n in range(3)],
        literal_rows=make_statement_rows(*(case[:3] for case in cases)),
    )
    report = run_loan_hold_statements(spark, tables.root, str(tmp_path))

    assert multiset(report) == multiset(
        (n, *case[:2], *case[3:]) for n, case in enumerate(cases)
    )
    store = open_store(spark, str(tmp_path))
    assert multiset(store["loans"].filter("loan_id >= 11")) == multiset(
        [
            (11, 1, 22, 2, day(0), day(14), None, 0),
            (12, 1, None, None, day(0), None, None, 0),
        ]
    )
    assert (store["holds"].count(), store["rejected_statements"].count()) == (4, 9)


def test_interleaved_statements_with_hot_key_match_sequential_execution(
    strained, library, tmp_path
):
    rng = random.Random(0)
    policy = Policy(loan_cap=3, hold_cap=2)
    rows = []
    for _ in range(400):
        values = of(
            rng.randrange(61), rng.choice([0, rng.randrange(41), rng.randrange(41)])
        )
        if rng.random() < 0.7:
            return_date = rng.choice([None, None, day(3), day(rng.randrange(20))])
            values |= {
                "loan_date": day(0),
                "due_date": day(9),
                "return_date": return_date,
            }
            rows.append((rng.randrange(200), "loans", values | {"amount_due": 0}))
        else:
            values |= {
                "hold_date": day(0),
                "status": rng.choice(["active"] * 2 + ["cancelled"]),
            }
            rows.append((rng.randrange(100), "holds", values))
    data_dir = library(
        members=map(member, range(40)),
        copies=[copy(1, n) for n in range(60)],
        literal_rows=make_statement_rows(*rows),
    ).root

    model = DeskModel(data_dir, policy)
    expected_reasons = {}
    statements = defaultdict(dict)
    for row_id, (statement_id, table, values) in enumerate(rows):
        statements[statement_id, table][row_id] = values
    for (_, table), statement in statements.items():
        staged_model = deepcopy(model)
        errors = {
            n: staged_model.insert_anyway(RECORD_SPECS[table], row)
            for n, row in statement.items()
        }
        failed = any(errors.values())
        expected_reasons |= {
            n: error or ("statement" if failed else None) for n, error in errors.items()
        }
        model = model if failed else staged_model

    report = run_loan_hold_statements(strained, data_dir, str(tmp_path), policy)
    assert index_by(report, "row_id", "reject_reason") == expected_reasons
    assert {None, "statement", "loan_cap", "hold_cap", "copy_out"} <= set(
        expected_reasons.values()
    )
    for name in ("loans", "holds"):
        assert multiset(open_store(strained, str(tmp_path))[name]) == table_multiset(
            name, model.rows[name]
        )
