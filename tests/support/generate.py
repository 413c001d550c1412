"""Generate a small synthetic library dataset that violates as many constraints as possible.

Each table is skewed, with about a third of its rows on one hot key. Values come from narrow ranges
so that ties, conflicts and boundary cases are common, and every optional column contains nulls.
"""

import random
from datetime import datetime, time, timedelta
from decimal import Decimal

from lendframe.schema import RECORD_SPECS
from tests.support.tables import LOAN_DEFAULTS, TODAY, author, day

_MEMBERS, _BOOKS, _AUTHORS = 14, 24, 30
_FIRST_NAMES = ["Ana", "ANA", " Aná", "Ana Bo", ""]
_LAST_NAMES = [
    "Moss",
    "Mos",
    "Most",
    "Mist",
    "Móss",
    "M\U0001f4d8ss",
    "Ross ",
    "Vale",
    "",
    "a",
]
_GENRES = ["Saga", "Sagas", " saga", "Épic", "Épic", "Verse", "s", ""]
_TITLES = [
    "Tide",
    "tide ",
    "Tíde",
    "À sea",
    "Zed",
    "10 a",
    "9 a",
    "a-b",
    "a b",
    " ",
    "",
    "x\ny",
]
_POSTAL_CODES = [
    "A1B 2C3",
    "A1B 2C3  ",
    " A1B 2C3",
    "A1B 2C3\t",
    "A1B-2C3-9",
    "\U0001f4d8" * 7,
]
_STATUSES = ["active"] * 6 + ["fulfilled"] * 4 + ["cancelled", "Active", "active ", ""]
# Maps each type to (literals that cast successfully, literals that must fail to cast).
_LITERALS = {
    "int": (
        ["7", " +07 ", "-2147483648"],
        ["2147483648", "1.0", "", "7\n", "٧", "\t7"],
    ),
    "bigint": (
        ["1", " 2", "+3", "30", "31", "99"],
        ["9223372036854775808", "1e3", "- 1", "1L"],
    ),
    "date": (
        ["2021-04-01", " 2020-02-29 ", "0001-01-01"],
        ["2021-02-30", "0000-01-01", "2021-4-1", "2021-04-01T10"],
    ),
    "decimal(18,2)": (
        ["1.005", "-0.005", " 3 "],
        ["9999999999999999.995", ".5", "1.", "1e2"],
    ),
    "status": (["active", "cancelled"], [" active", "Active", ""]),
    "string": (["Tide", " Vale ", "", "A1B 2C3  ", "far too long"], ["Saga"]),
}


class _DataRandom(random.Random):
    def maybe(self, value, null_rate=0.04):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, max_key):
        """Return a skewed key: 1 about a third of the time, occasionally null or nonexistent."""
        return self.maybe(1 if self.random() < 1 / 3 else self.randint(1, max_key + 1))

    def copy(self):
        isbn = self.key(_BOOKS)
        return {
            "isbn": isbn,
            "copy_no": self.maybe(1 if isbn == 1 else self.randint(1, 4)),
        }

    def money(self):
        return self.pick([Decimal(0), Decimal(0), Decimal("2.50"), Decimal("-1.25")])

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_dirty_library(seed: int) -> dict[str, list[dict]]:
    rng = _DataRandom(seed)
    copies = [
        {"isbn": isbn, "copy_no": no}
        for isbn in range(1, _BOOKS - 1)
        for no in (1, 2, 3)
    ]
    book_authors = [
        {"author_id": rng.key(_AUTHORS), "isbn": rng.key(_BOOKS)} for _ in range(60)
    ]
    return {
        "members": [
            _random_member(rng, key)
            for key in [*range(1, _MEMBERS + 1), *range(100, 160)]
        ],
        "books": rng.with_repeats(
            [_random_book(rng, isbn) for isbn in range(1, _BOOKS + 1)]
        ),
        "authors": [_random_author(rng, key) for key in range(1, _AUTHORS + 1)],
        "copies": copies + [rng.copy() for _ in range(60)],
        "book_authors": rng.with_repeats(book_authors),
        "loans": [_random_loan(rng, 3 * index) for index in range(900)],
        "holds": [_random_hold(rng, 2 * index) for index in range(150)],
        "desk_requests": rng.with_repeats(
            [_random_request(rng, index) for index in range(420)]
        ),
        "loan_edits": rng.with_repeats(
            [_random_edit(rng, index) for index in range(300)]
        ),
        "key_changes": [_random_key_change(rng, index) for index in range(160)],
        "literal_rows": [_random_literal_row(rng, index) for index in range(400)],
    }


def _random_member(rng, member_id):
    return {
        "member_id": member_id,
        "first_name": rng.pick(_FIRST_NAMES),
        "last_name": rng.pick(_LAST_NAMES),
        "street_no": rng.pick([1, 1, 2]),
        "street": rng.pick(["Mill Lane", "mill  lane "]),
        "apt": rng.maybe(3, 0.5),
        "city": rng.pick(["Northby", "NORTHBY", "Nörthby", "Southby"]),
        "postal_code": rng.pick(_POSTAL_CODES + ["A1B 2C3"] * 12),
    }


def _random_book(rng, isbn):
    return {
        "isbn": isbn,
        "title": rng.pick(_TITLES),
        "genre": rng.maybe(rng.choice(_GENRES), 0.1),
        "edition_year": rng.pick([1999, 2014, 2015, 9999]),
        "publisher": rng.pick(["Tern Press", "tern press", "Terns"]),
        "shelf_mark": rng.pick(["AB 1", "CD 2"]),
    }


def _random_author(rng, author_id):
    return author(author_id, rng.pick(_FIRST_NAMES), rng.pick(_LAST_NAMES))


def _random_loan(rng, loan_id):
    loan_offset = rng.choice([-800, -380, -200, -105, -25]) + rng.randint(0, 27)
    return {
        "loan_id": loan_id,
        **rng.copy(),
        "member_id": rng.key(_MEMBERS),
        "loan_date": rng.maybe(day(loan_offset)),
        "due_date": rng.maybe(day(loan_offset + rng.choice([14] * 12 + [7, 0, -3]))),
        "return_date": rng.maybe(day(loan_offset + rng.randint(-1, 22)), 0.05),
        "amount_due": rng.money(),
    }


def _random_hold(rng, hold_id):
    return {
        "hold_id": hold_id,
        **rng.copy(),
        "member_id": rng.key(_MEMBERS),
        "hold_date": rng.maybe(day(rng.choice([-810, -105, -25]) + rng.randint(0, 20))),
        "status": rng.pick(_STATUSES[4:]),
    }


def _random_timestamp(rng, index):
    """Return an event time: about 20 per day at 15-minute intervals, a few arriving days late."""
    day_offset = index // 20 - (rng.randint(1, 9) if rng.random() < 0.08 else 0)
    offset = timedelta(
        days=day_offset, minutes=15 * (index % 20), microseconds=rng.choice([0, 0, 1])
    )
    return datetime.combine(TODAY, time(21)) + offset


def _random_request(rng, index):
    sent_at = _random_timestamp(rng, index)
    loan_offset = (sent_at.date() - TODAY).days + rng.randint(-3, 2)
    omitted = [
        name for name in (*LOAN_DEFAULTS, "status", "isbn", None) if rng.random() < 0.7
    ]
    return {
        "request_id": 7 * index - 100,
        "sent_at": sent_at,
        "kind": rng.choice(
            ["checkout"] * 10 + ["return"] * 8 + ["hold"] * 5 + ["Hold"]
        ),
        **rng.copy(),
        "member_id": rng.key(_MEMBERS),
        "loan_date": rng.maybe(day(loan_offset), 0.1),
        "due_date": rng.maybe(day(loan_offset + rng.choice([14, 14, 3, 0])), 0.1),
        "return_date": rng.maybe(day(loan_offset + rng.randint(0, 9)), 0.5),
        "amount_due": rng.money(),
        "hold_date": rng.maybe(day(index // 100)),
        "status": rng.pick(_STATUSES),
        "omitted": rng.maybe(omitted),
    }


def _random_edit(rng, index):
    loan_index = rng.key(60)
    return {
        "edit_id": 5 * index,
        "edited_at": _random_timestamp(rng, index // 2),
        "loan_id": (
            None if loan_index is None else 3 * loan_index + (rng.random() < 0.05)
        ),
        "new_due_date": rng.maybe(day(rng.choice([-900, -100, 3, 3, 9])), 0.5),
        "new_return_date": rng.maybe(day(rng.choice([-900, -90, 5, 12])), 0.6),
        "new_amount_due": rng.maybe(Decimal(rng.randint(0, 9)), 0.7),
    }


def _random_key_change(rng, change_id):
    old_keys = {"member_id": rng.key(24), "author_id": rng.key(40), **rng.copy()}
    new_keys = {f"new_{name}": rng.maybe(rng.randint(1, 36)) for name in old_keys}
    kind = rng.choice(["rekey"] * 14 + ["delete", "Delete"])
    table = rng.choice(["members", "authors", "books", "copies", "loans"])
    return {
        "change_id": change_id,
        "kind": kind,
        "target_table": table,
        **old_keys,
        **new_keys,
    }


def _random_literal_row(rng, index):
    spec = rng.choice(list(RECORD_SPECS.values()))
    names = [name for name in spec.supplied_columns if rng.random() < 0.95]
    rng.shuffle(names)
    type_names = [
        name if name in spec.labels else spec.columns[name].simpleString()
        for name in names
    ]
    pools = [
        invalid if rng.random() < 0.06 else valid
        for valid, invalid in map(_LITERALS.get, type_names)
    ]
    literals = [rng.maybe(rng.choice(pool), 0.02) for pool in pools]
    if rng.random() < 0.1:
        names.append(rng.choice([None, "isbn", "ISBN", spec.primary_key[0]]))
        literals += ["1"] * rng.randint(0, 1)
    return {
        "row_id": 2 * index,
        "statement_id": index // 6,
        "target_table": spec.name if rng.random() < 0.97 else "Loans",
        "column_names": rng.maybe(names, 0.02),
        "literals": rng.maybe(literals, 0.02),
    }
