"""Test jobs against hand-computed results covering nulls, ties, duplicates and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendframe.jobs import find_jobs
from lendframe.plans.checks.profile import column_profile
from tests.support.background import precompute_in_background
from tests.support.tables import (
    author,
    multiset,
    book,
    copy,
    day,
    hold,
    book_author,
    literal_rows,
    loan,
    member,
    request,
    write_tables,
)

EXAMPLES = {}
RETURNED = {"return_date": day(-2)}
BOOK_VALUES = {
    "genre": "Saga",
    "edition_year": "2000",
    "publisher": "Tern Press",
    "shelf_mark": "AB 1",
}
MEMBER_VALUES = {
    "first_name": "",
    "last_name": "Vale",
    "street_no": " 2",
    "street": "Quay",
    "city": "Ash",
}


def example(job: str, expected: list[tuple], **tables) -> None:
    EXAMPLES[job] = expected, tables


def at(hour: int, minute: int = 0, day_offset: int = 0) -> datetime:
    return datetime(2021, 4, 12 + day_offset, hour, minute)


def changes(kind: str, table: str, *keys: dict) -> list[dict]:
    return [{"kind": kind, "target_table": table, **key} for key in keys]


def in_order(key_changes: list[dict]) -> list[dict]:
    return [
        {"change_id": change_id, **change}
        for change_id, change in enumerate(key_changes)
    ]


def make_isbn_changes(*pairs: tuple) -> list[dict]:
    return in_order(
        changes(
            "rekey", "books", *({"isbn": old, "new_isbn": new} for old, new in pairs)
        )
    )


def edit(edit_id: int, loan_id: int, hour: int, due_offset: int | None) -> dict:
    new_due_date = None if due_offset is None else day(due_offset)
    return {
        "edit_id": edit_id,
        "loan_id": loan_id,
        "edited_at": at(hour),
        "new_due_date": new_due_date,
    }


example(
    "check_not_null",
    [("members", 1, "street"), ("members", 1, "city"), ("books", 5, "genre")],
    members=[member(1, street=None, city=None), member(2, first_name="", apt=None)],
    books=[book(5, genre=None)] * 2,
    authors=[author(1, " ")],
)
example(
    "check_primary_key",
    [
        ("books", 1, None, "duplicate", 2),
        ("copies", 1, None, "null", 2),
        ("book_authors", None, 1, "null", 1),
        ("book_authors", 7, 1, "duplicate", 3),
    ],
    books=[book(1), book(1), book(2)],
    copies=[copy(1, None), copy(1, None), copy(1, 1), copy(2, 1)],
    book_authors=[book_author(None, 1), *[book_author(7, 1)] * 3],
)
example(
    "check_business_key",
    [("loans", 3, 3, 2), ("loans", 9, 3, 2), ("holds", 1, 1, 2), ("holds", 2, 1, 2)],
    loans=[
        loan(9),
        loan(3, **RETURNED),
        loan(4, member_id=2),
        *(loan(n, None) for n in (5, 6)),
    ],
    holds=[
        hold(1),
        hold(2, status=None),
        hold(3, hold_date=None),
        hold(4, hold_date=None),
    ],
)
example(
    "check_one_open_loan",
    [(1, 1, 1, 2), (2, 1, 1, 2)],
    loans=[
        loan(1),
        loan(2, member_id=None),
        loan(3, **RETURNED),
        loan(4, 1, None),
        loan(5, 1, None),
    ],
)
example(
    "check_foreign_key",
    [
        ("copies", "books", 9, None, 2),
        ("book_authors", "authors", 7, None, 1),
        ("loans", "copies", 1, 1, 1),
        ("holds", "members", 5, None, 1),
    ],
    members=[member(1)],
    books=[book(1)] * 2,
    copies=[copy(9, 1), copy(9, 1), copy(None, 1), copy(1, 2)],
    book_authors=[book_author(7, None)],
    loans=[loan(1), loan(2, 9), loan(3, 8, None, None)],
    holds=[hold(1, 9, member_id=5)],
)
example(
    "check_loan_dates",
    [(1, "due_date", -1), (1, "return_date", 0)],
    loans=[
        loan(1, due_date=day(-11), return_date=day(-10)),
        loan(2, due_date=None, return_date=day(-9)),
        loan(3, loan_date=None),
    ],
)
example(
    "check_hold_status",
    [(0, "Active"), (1, "active "), (2, "")],
    holds=[
        hold(n, status=s)
        for n, s in enumerate(["Active", "active ", "", None, "fulfilled"])
    ],
)
example(
    "check_postal_length",
    [(0, "A1B     ", "cut", "A1B    "), (1, " A1B 2C3", "reject", None)]
    + [(2, "A1B 2C3\t", "reject", None)],
    members=[
        member(n, postal_code=code)
        for n, code in enumerate(
            ["A1B     ", " A1B 2C3", "A1B 2C3\t", "\U0001f4d8" * 7, None]
        )
    ],
)
example(
    "loan_quota",
    [
        (1, 1, 9, False),
        (2, 1, 9, False),
        (3, 1, 10, True),
        (4, 1, 10, True),
        (5, None, 0, False),
    ],
    loans=[
        *map(loan, range(9)),
        loan(9, **RETURNED),
        *(loan(n, 1, 1, None) for n in range(10, 21)),
    ],
    desk_requests=[
        *(request(n, "checkout", **RETURNED) for n in (1, 4)),
        *(request(n, "checkout") for n in (3, 2, 2)),
        request(5, "checkout", member_id=None),
    ],
)
example(
    "hold_quota",
    [
        (1, 1, 2, False),
        (2, 1, 2, False),
        (3, 1, 3, True),
        (4, 1, 3, True),
        (5, None, 0, False),
    ],
    holds=[
        hold(1),
        hold(2),
        hold(3, status="Active"),
        *(hold(n, 1, 1, None) for n in (4, 5, 6)),
    ],
    desk_requests=[
        *(request(n, "hold", status=None) for n in (1, 4)),
        *(request(n, "hold") for n in (3, 2, 2)),
        request(5, "hold", member_id=None),
    ],
)
example(
    "hold_requires_loan",
    [(2, 1, 2, 1, 1), (3, 1, None, 1, 1), (4, None, 1, 1, 0)],
    loans=[
        loan(1),
        loan(2),
        loan(3, 1, 2, **RETURNED),
        loan(4, 1, None),
        loan(5, None),
    ],
    holds=[
        hold(1),
        hold(2, 1, 2),
        hold(3, 1, None),
        hold(4, None),
        hold(5, 1, 2, status=None),
    ],
)
example(
    "checkout_defaults",
    [(1, 1, 1, 1, day(-5), day(16), None, None), (2, 1, 1, 1, None, None, None, None)]
    + [(3, 1, 1, 1, None, None, None, 0)],
    desk_requests=[
        *[request(1, "checkout", on=2, loan_date=day(-5), amount_due=None)] * 2,
        request(2, "checkout", omitted=None),
        request(
            3,
            "checkout",
            amount_due=Decimal(9),
            omitted=["amount_due", "isbn", "Due_date"],
        ),
        request(4, "hold"),
    ],
)
example(
    "literal_conversion_errors",
    [
        (0, "isbn", "loans", "bigint", ""),
        (0, "due_date", "loans", "date", "2021-02-29"),
        (1, "status", "holds", "status", " active"),
        (2, "apt", "members", "int", "2147483648"),
    ],
    literal_rows=literal_rows(
        [
            ("loans", {"isbn": "", "due_date": "2021-02-29", "amount_due": " -1.005 "}),
            ("holds", {"status": " active", "hold_date": None}),
            ("members", {"apt": "2147483648", "street_no": "-2147483648"}),
            ("loans", {"loan_id": "1", "isbn": "x"}),
        ]
    ),
)
example(
    "literal_load",
    [
        (0, "authors", "loaded", 1),
        (1, "loans", "bad_value", None),
        (2, "loans", "loaded", 1),
    ]
    + [
        (3, "Loans", "malformed", None),
        (4, "copies", "loaded", None),
        (5, "authors", "loaded", 2),
    ],
    literal_rows=literal_rows(
        [("authors", {}), ("loans", {"isbn": "x"})]
        + [(table, {}) for table in ("loans", "Loans", "copies", "authors")]
    ),
)
example(
    "loan_history_import",
    [
        (0, 8, 5, None, None, day(-11), day(14), None, Decimal("-0.01")),
        (2, 9, None, None, None, day(0), None, None, 0),
    ],
    loans=[loan(7)],
    literal_rows=literal_rows(
        [
            ("loans", {"amount_due": "-0.005", "isbn": "5", "loan_date": "2021-04-01"}),
            ("loans", {"isbn": "five"}),
            ("loans", {"due_date": None}),
        ]
    ),
)
example(
    "member_enrolment",
    [
        (0, "max_length", *[None] * 8),
        (1, None, 5, "", "Vale", 2, "Quay", None, "Ash", "A1B 2C3"),
    ],
    members=[member(4)],
    literal_rows=literal_rows(
        ("members", {**MEMBER_VALUES, "postal_code": code})
        for code in ("A1B 2C34", "A1B 2C3  ")
    ),
)
example(
    "author_registration",
    [(0, "statement", None, None, None), (1, "not_null", None, None, None)]
    + [(2, None, 8, "", "Fell"), (3, None, 9, "", "Fell")],
    authors=[author(7)],
    literal_rows=[
        {**row, "statement_id": row["row_id"] // 2}
        for row in literal_rows(
            ("authors", {"author_last_name": "Fell", "author_first_name": first_name})
            for first_name in ("Una", None, "", "")
        )
    ],
)
example(
    "catalogue_accession",
    [(0, "copies", None), (1, "books", "not_null"), (2, "books", None)]
    + [(3, "copies", "duplicate_key"), (4, "book_authors", "foreign_key")],
    literal_rows=literal_rows(
        [
            ("copies", {"isbn": "2", "copy_no": "1"}),
            ("books", {"isbn": "2", **BOOK_VALUES}),
            ("books", {"isbn": "2", "title": "", **BOOK_VALUES}),
            ("copies", {"isbn": "2", "copy_no": "1"}),
            ("book_authors", {"isbn": "2", "author_id": "7"}),
        ]
    ),
)
example(
    "book_upsert",
    [
        (isbn, title, "Saga", 2000, "Tern Press", "AB 1", outcome)
        for isbn, title, outcome in [
            (1, "Book 1", "unchanged"),
            (2, "A", "updated"),
            (3, "B", "inserted"),
        ]
    ],
    books=[book(1), book(1), book(2, title=None)],
    literal_rows=literal_rows(
        ("books", {"isbn": isbn, "title": title, **BOOK_VALUES})
        for isbn, title in [
            ("1", "New"),
            ("1", "Book 1"),
            ("2", "A"),
            ("3", "B"),
            ("3", None),
        ]
    ),
)
example(
    "due_date_history",
    [(1, 1, None, None, at(9)), (1, 2, day(7), at(9), at(11))]
    + [
        (1, 3, day(8), at(11), at(11)),
        (1, 4, day(7), at(11), None),
        (2, 1, day(4), None, None),
    ],
    loans=[loan(1, due_date=None), loan(2), loan(3)],
    loan_edits=[
        edit(1, 1, 10, 7),
        edit(2, 1, 11, 8),
        edit(2, 1, 11, 8),
        edit(3, 1, 11, 7),
    ]
    + [edit(4, 1, 9, 7), edit(5, 2, 9, 4), edit(6, 3, 9, None), edit(7, 99, 9, 4)],
)
example(
    "bulk_renewal",
    [
        (1, day(14), 20, True),
        (2, day(14), None, True),
        (3, day(0), 0, False),
        (4, None, 0, False),
    ],
    loans=[loan(1, due_date=day(-40)), loan(2, due_date=day(-1), amount_due=None)]
    + [loan(3, due_date=day(0)), loan(4, due_date=None)],
)
example(
    "collated_title_index",
    [(1, "Zed", 6, 4), (2, "À sea", 5, 6), (3, "A sea", 4, 3), (4, "a sea", 3, 5)]
    + [(5, "9", 2, 2), (6, "10", 1, 1), (7, None, 7, 7), (8, None, 8, 8)],
    books=[
        book(isbn, title=title)
        for isbn, title in enumerate(
            ["Zed", "À sea", "A sea", "a sea", "9", "10", None, None], 1
        )
    ]
    * 2,
)
example(
    "daily_loans_out",
    [
        (day(-3), 2, 0, 2, 0),
        (day(-2), 0, 0, 2, 0),
        (day(-1), 0, 0, 2, 1),
        (day(0), 0, 1, 1, 0),
    ],
    loans=[
        loan(1, loan_date=day(-3), due_date=day(-2), return_date=day(0)),
        loan(2, None, loan_date=day(-3), due_date=None, return_date=day(5)),
        loan(3, return_date=day(-10)),
        loan(4, loan_date=day(1)),
    ],
)
example(
    "circulation_rollup",
    [(level, "Saga", None, None, 2, 1, 1, 3) for level in range(4)]
    + [(level, None, None, None, 1, 0, 0, 0) for level in range(4)]
    + [(level, None, None, None, 3, 1, 1, 3) for level in range(4, 8)],
    books=[book(1)] * 2,
    loans=[
        loan(1, loan_date=None, return_date=day(5), amount_due=Decimal(3)),
        loan(2, loan_date=None, return_date=day(4)),
        loan(3, 9, member_id=None, loan_date=None, amount_due=None),
    ],
)
example(
    "author_circulation",
    [(1, 2, 4, 2, 2.5), (2, 1, 3, 2, 1.5), (3, 0, 0, 0, 0.0)],
    authors=[author(1), author(2), author(3)],
    book_authors=[
        book_author(1, 1),
        book_author(1, 1),
        book_author(2, 1),
        book_author(9, 1),
        book_author(1, 2),
        book_author(3, None),
    ],
    loans=[
        loan(1),
        loan(2, member_id=2),
        loan(3, member_id=None),
        loan(4, 2),
        loan(5, None),
    ],
)
example(
    "frequent_genre_sets",
    [(["Saga"], 1, 40, 1.0), (["Epic"], 1, 2, 0.05), (["Epic", "Saga"], 2, 2, 0.05)],
    books=[book(1), book(2, genre="Epic"), book(3, genre="Verse"), book(4, genre=None)],
    loans=[
        loan(n, member_id=n % 20, loan_date=day(-400 * (n // 20))) for n in range(40)
    ]
    + [loan(40, 2), loan(41, 2), loan(42, 2, 1, 2), loan(43, 3), loan(44, 4, 1, 77)],
)
example(
    "late_fine_audit",
    [(1, 0, 4, "under", 0), (2, 11, 0, "over", None), (3, 1, 1, "same", -1)],
    loans=[
        loan(1, due_date=date(2021, 4, 24), return_date=date(2021, 5, 2)),
        loan(
            2,
            due_date=date(2020, 11, 3),
            return_date=date(2020, 10, 25),
            amount_due=None,
        ),
        loan(3, return_date=day(6)),
        loan(4),
    ],
)
example(
    "loan_cap_history",
    [(1, 11, day(-10), 8 + 2)],
    loans=[*map(loan, range(10)), loan(10, **RETURNED), loan(11, loan_date=day(-1))]
    + [loan(12, member_id=2, return_date=day(-10)), loan(13, member_id=None)],
)
example(
    "overlapping_loans",
    [(1, 3, 1, 1, day(-4), 2), (2, 3, 1, 1, day(-2), 3)],
    loans=[loan(1, **RETURNED), loan(2, loan_date=day(-2)), loan(3, loan_date=day(-4))]
    + [loan(4, 1, None), loan(5, 1, None)],
)
example(
    "hold_placement_audit",
    [(1, 2, "on_shelf"), (2, 2, "own_loan"), (3, 2, "out"), (4, None, "never_lent")]
    + [(5, None, "incomplete")],
    loans=[loan(1), loan(2, **RETURNED), loan(3, loan_date=None)],
    holds=[
        hold(n, member_id=member_id, hold_date=offset and day(offset))
        for n, member_id, offset in [
            (1, 1, -2),
            (2, 1, -10),
            (3, None, -3),
            (4, 1, -11),
            (5, 1, None),
        ]
    ],
)
example(
    "top_titles_per_genre",
    [("Saga", 2021, 1, 11, "Book 11", 2, 2 / 12)]
    + [
        ("Saga", 2021, isbn + 1, isbn, f"Book {isbn}", 1, 1 / 12)
        for isbn in range(1, 10)
    ],
    books=[*map(book, range(1, 12)), book(1), book(12, genre=None)],
    loans=[
        *(loan(n, n) for n in range(1, 14)),
        loan(20, 11),
        loan(21, 5, loan_date=None),
    ],
)
example(
    "hold_wait_times",
    [("Saga", 3, 2, 1.5, 0, 3), (None, 1, 0, None, None, None)],
    books=[book(1), book(1), book(2, genre=None)],
    loans=[loan(1), loan(2, loan_date=day(-5))],
    holds=[
        hold(n, isbn, hold_date=day(offset), status="fulfilled")
        for n, isbn, offset in [
            (1, 1, -10),
            (2, 1, -8),
            (3, 1, -4),
            (4, 2, -10),
            (5, 9, -10),
        ]
    ],
)
example(
    "title_availability",
    [(1, 3, 1, 1, 1, 4), (2, 0, 0, 0, 0, 0)],
    books=[book(1), book(1), book(2)],
    copies=[copy(1, copy_no) for copy_no in (1, 1, 2, 3, None)],
    loans=[loan(1), loan(2), loan(3, 1, 3, **RETURNED), loan(4, 1, 9)],
    holds=[
        *(hold(n, 1, copy_no) for n, copy_no in enumerate([1, 2, 2, None])),
        hold(9, 1, 3, status=None),
    ],
)
example(
    "copy_utilisation",
    [
        (1, 1, 3, day(-4), 11, False),
        (1, 2, 1, day(-370), 6, True),
        (1, 3, 0, None, 0, True),
    ],
    copies=[copy(1, copy_no) for copy_no in (1, 1, 2, 3, None)],
    loans=[loan(1, **RETURNED), loan(2, loan_date=day(-4)), loan(3, loan_date=None)]
    + [loan(4, 1, 2, loan_date=day(-370), return_date=day(-364))],
)
example(
    "member_accounts",
    [(1, 10, 1, 2, -2, False, True), (2, 0, 0, 0, 0, True, True)],
    members=[member(1), member(2)],
    loans=[loan(n, due_date=day(n - 1), amount_due=None) for n in range(10)]
    + [loan(10, amount_due=Decimal(-2), **RETURNED), loan(11, member_id=None)],
    holds=[hold(1), hold(2), hold(3, status="Active")],
)
example(
    "overdue_notices",
    [(1, 4, 3, 4, "Book 2; Book 1; Book 2")],
    members=[member(1)],
    books=[book(1), book(1), book(2)],
    loans=[
        loan(n, isbn, due_date=day(due_offset))
        for n, (isbn, due_offset) in enumerate(
            [(1, -2), (2, -2), (2, -3), (9, -1), (1, 0)]
        )
    ],
)
example(
    "member_cohort_retention",
    [(date(2020, 12, 1), 0, 2, 2, 1.0), (date(2020, 12, 1), 4, 1, 2, 0.5)],
    members=[member(1), member(2)],
    loans=[
        loan(7),
        loan(8),
        *(loan(n, 1, 1, n, loan_date=date(2020, 12, 31)) for n in (1, 2, 3)),
    ],
)
example(
    "approx_loan_length_quantiles",
    [(None, 10, 5, 9, 10)],
    books=[book(1, genre=None)] * 2,
    loans=[*(loan(n, return_date=day(n - 10)) for n in range(11)), loan(20)],
)
example(
    "approx_heavy_keys",
    [("isbn", 0, 3, 3000), ("member_id", 1, 3001, 3001)],
    loans=[*(loan(n, n if n > 2 else 0) for n in range(3000)), loan(3000, None)],
)
example(
    "rekey_chain_resolution",
    [("books", 1, 3, 2, False), ("books", 2, 3, 1, False)]
    + [("books", 5, None, None, True), ("books", 6, None, None, True)],
    key_changes=make_isbn_changes((2, 3), (1, 2), (1, 5), (3, None), (5, 5), (6, 5)),
)
example(
    "coauthor_groups",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    authors=list(map(author, range(1, 5))),
    book_authors=[
        book_author(3, 1),
        book_author(2, 1),
        book_author(2, 2),
        book_author(1, 2),
    ]
    + [
        book_author(9, 2),
        book_author(9, 3),
        book_author(4, 3),
        book_author(4, None),
        book_author(1, None),
    ],
)
example(
    "duplicate_member_clusters",
    [(key, 0, 3, 1) for key in range(3)],
    members=[
        member(n, street_no=1, last_name=name)
        for n, name in enumerate([" MÓSS", "Mist", "Most", "Msot ", None, None])
    ],
    loans=[loan(1), loan(2, **RETURNED), loan(3, member_id=3)],
)
example(
    "label_variants",
    [("genre", "Sagas", 1, "saga", "Sagas"), ("genre", "saga ", 1, "saga", "Sagas")]
    + [("city", "Âsh", 2, "ash", "Âsh"), ("city", "Ash", 1, "ash", "Âsh")]
    + [("city", "Ashs", 1, "ashs", "Ashs")],
    books=[
        book(n, genre=g, publisher=None)
        for n, g in [(1, "Sagas"), (2, "saga "), (2, "saga ")]
    ],
    members=[
        member(n, city=city)
        for n, city in enumerate(["Âsh", "Âsh", "Ash", "Ashs", None])
    ],
)
example(
    "edition_groups",
    [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 0), (4, 4, 1, 0), (5, 5, 1, 0)],
    books=[
        book(n, title=title)
        for n, title in enumerate(["Tide", " TÍDE", *["Tide"] * 3], 1)
    ],
    book_authors=[
        book_author(1, 1),
        book_author(2, 1),
        book_author(2, 2),
        book_author(1, 2),
        book_author(1, 2),
        book_author(1, 3),
    ],
    loans=[loan(1), loan(2, 2)],
)
example(
    "borrowed_together",
    [(1, 2, 3, 0.75, 1.0)],
    loans=[
        loan(10 * member_id + isbn, isbn, 1, member_id)
        for member_id in (1, 2, 3)
        for isbn in (1, 2)
    ]
    + [
        loan(1),
        loan(2, 1, 1, 4),
        loan(3, 3),
        loan(4, 3, 1, 2),
        loan(5, 3, 1, 3, loan_date=day(0)),
    ],
)
example(
    "isbn_rekey_cascade",
    [("books", None, None, 1, 5), ("copies", None, 1, 1, 5), ("loans", 1, 1, 1, 5)],
    books=[book(1), book(1), book(2)],
    copies=[copy(1, 1)] * 2,
    loans=[loan(1), loan(2, 1, 9), loan(3, 1, None)],
    key_changes=make_isbn_changes((1, 2), (1, 5), (2, 5)),
)
example(
    "copy_rekey_cascade",
    [("copies", None, 1, 1, 2, 1), ("holds", 4, 1, 1, 2, 1)],
    books=[book(2)],
    copies=[copy(1, 1), copy(1, 2)],
    holds=[hold(4), hold(5, 1, 2)],
    key_changes=in_order(
        changes(
            "rekey",
            "copies",
            *(dict(copy(1, 1), new_isbn=n, new_copy_no=1) for n in (9, 2)),
        )
    ),
)
example(
    "person_rekey_cascade",
    [("authors", None, 1, 5), ("book_authors", 3, 1, 5)],
    members=[member(1), member(2)],
    authors=[author(1)],
    book_authors=[book_author(1, 3)] * 2,
    loans=[loan(1)],
    key_changes=in_order(
        changes(
            "rekey",
            "members",
            *({"member_id": n, "new_member_id": 3 - n} for n in (1, 2)),
        )
        + changes(
            "rekey",
            "authors",
            *({"author_id": n, "new_author_id": n + 4} for n in (1, 5)),
        )
    ),
)

ONE_DELETION = {
    "books": [book(1), book(1), book(2)],
    "copies": [copy(1, 1), copy(1, 1), copy(1, 2), copy(2, 1)],
    "book_authors": [book_author(7, 1), book_author(7, 2)],
    "loans": [
        loan(1, amount_due=Decimal(2)),
        loan(2, **RETURNED),
        loan(3, 1, 9),
        loan(4, 2, 1, 5),
    ],
    "holds": [hold(1, 1, 2), hold(2, 1, None)],
    "key_changes": in_order(
        changes("delete", "books", {"isbn": 1})
        + changes("delete", "members", {"member_id": 5})
    ),
}
example(
    "delete_impact",
    [(0, "books", True, 2, 1, 2, 1, 1, 2), (1, "members", False, 0, 0, 0, 0, 0, 0)],
    **ONE_DELETION,
)
example(
    "cascade_delete",
    [("books", None, 1, None), ("copies", None, 1, 1), ("copies", None, 1, 2)]
    + [("book_authors", 7, 1, None), ("loans", 1, None, None), ("loans", 2, None, None)]
    + [("holds", 1, None, None)],
    **ONE_DELETION,
)

example(
    "stream_desk_load",
    [(at(11, minute), "hold", at(12, minute), 2) for minute in (15, 30, 45)]
    + [(at(11), "hold", at(12), 1), (at(12), "hold", at(13), 1)],
    desk_requests=[
        request(1, "hold"),
        request(1, "hold"),
        request(2, "hold", sent_at=at(11, 59)),
    ],
)
example(
    "stream_checkouts_by_genre",
    [(day(0), "Saga", 2), (day(-3), None, 1)],
    books=[book(1), book(1), book(2, genre=None)],
    desk_requests=[request(n, "checkout") for n in (1, 1, 2)]
    + [
        request(3, "checkout", isbn=2, on=-3),
        request(4, "checkout", isbn=9),
        request(5, "hold"),
    ],
)
example(
    "stream_copy_status",
    [(1, 1, "out", 1, 2, at(12)), (1, 2, "in", None, 4, at(12))],
    desk_requests=[
        request(1, "return"),
        request(2, "checkout"),
        request(3, "return", on=-1),
    ]
    + [
        request(4, "return", 2),
        request(5, "checkout", 2, **RETURNED),
        request(6, "return", None),
    ],
)
example(
    "stream_checkout_return_match",
    [(3, 1, 14 * 86400), (4, None, None), (5, None, None), (6, None, None)],
    desk_requests=[request(n, "return", on=14) for n in (2, 1)]
    + [
        request(n, "checkout", on=offset)
        for n, offset in [(3, 0), (3, 0), (4, -1), (5, 14)]
    ]
    + [request(6, "checkout", None), request(7, "return", None, on=1)],
)
example(
    "stream_return_fines",
    [(1, 2, day(0), 20, 20), (2, 2, day(0), 0, None)],
    loans=[loan(1, due_date=day(-40)), loan(2, amount_due=None), loan(3, **RETURNED)],
    desk_requests=[
        request(n, "return", on=offset)
        for n, offset in [(1, -10), (2, 0), (2, 0), (3, 9)]
    ],
)
example(
    "stream_hold_admission",
    [(1, 1, "not_out"), (2, 1, "accepted"), (3, 1, "hold_cap"), (4, None, "accepted")],
    loans=[loan(1)],
    holds=[hold(1), hold(2)],
    desk_requests=[request(1, "hold", 2), request(2, "hold"), request(2, "hold")]
    + [request(3, "hold", status="cancelled"), request(4, "hold", member_id=None)],
)
example(
    "stream_pickup_alerts",
    [(2, 2, 1, 1, 5, 2)],
    holds=[hold(1, hold_date=None), hold(2, member_id=2), hold(3, member_id=3)]
    + [hold(4, member_id=None, hold_date=day(-9)), hold(5, status=None), hold(6, 1, 2)],
    desk_requests=[request(n, "return") for n in (6, 5, 5)],
)


@pytest.fixture(scope="module")
def job_rows(request, spark, tmp_path_factory):
    jobs = find_jobs()
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_job(name):
        return multiset(
            jobs[name](spark, write_tables(data_dirs[name], **EXAMPLES[name][1]))
        )

    yield from precompute_in_background(request, run_job)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(job_rows, name):
    assert job_rows(name=name) == multiset(EXAMPLES[name][0])


def test_column_profile_compares_strings_exactly_and_counts_code_points(library):
    names = ["Ivo", "Ivo", "ivo", "Ivo ", "\u00e9", "e\u0301", "\U0001f4d8" * 5, None]
    authors = [author(index // 2, name, None) for index, name in enumerate(names)]
    profile = column_profile(library(authors=authors)).collect()

    assert len(profile) == 35
    assert multiset(
        row[1:] for row in profile if row.table_name == "authors"
    ) == multiset(
        [
            ("author_id", 8, 0, 4, None),
            ("author_first_name", 8, 1, 6, 5),
            ("author_last_name", 8, 8, 0, None),
        ]
    )
    assert {row[2:] for row in profile if row.table_name != "authors"} == {
        (0, 0, 0, None)
    }
