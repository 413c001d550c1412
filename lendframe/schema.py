"""Schemas and constraints for the seven record tables and the four feeds that update them."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from lendframe.policy import Policy
from lendframe.spec import ForeignKey, DataModel, TableSpec, UniqueKey

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)

COPY_KEY = ("isbn", "copy_no")
IS_OPEN = "return_date IS NULL"
IS_ACTIVE = "status <=> 'active'"
HOLD_STATUSES = ("active", "cancelled", "fulfilled")

LOAN_BUSINESS_KEY = UniqueKey("business_key", (*COPY_KEY, "member_id", "loan_date"))
HOLD_BUSINESS_KEY = UniqueKey("business_key", (*COPY_KEY, "member_id", "hold_date"))
ONE_OPEN_LOAN = UniqueKey("one_open", COPY_KEY, where=IS_OPEN)

MEMBERS = TableSpec(
    "members",
    {
        "member_id": BIGINT,
        "first_name": TEXT,
        "last_name": TEXT,
        "street_no": INT,
        "street": TEXT,
        "apt": INT,
        "city": TEXT,
        "postal_code": TEXT,
    },
    primary_key=("member_id",),
    serial_id="member_id",
    required=("first_name", "last_name", "street_no", "street", "city"),
    max_lengths={"postal_code": 7},
)

BOOKS = TableSpec(
    "books",
    {
        "isbn": BIGINT,
        "title": TEXT,
        "genre": TEXT,
        "edition_year": INT,
        "publisher": TEXT,
        "shelf_mark": TEXT,
    },
    primary_key=("isbn",),
    required=("title", "genre", "edition_year", "publisher", "shelf_mark"),
)

AUTHORS = TableSpec(
    "authors",
    {"author_id": BIGINT, "author_first_name": TEXT, "author_last_name": TEXT},
    primary_key=("author_id",),
    serial_id="author_id",
    required=("author_first_name", "author_last_name"),
)

COPIES = TableSpec(
    "copies",
    {"isbn": BIGINT, "copy_no": BIGINT},
    primary_key=COPY_KEY,
    foreign_keys=(ForeignKey(("isbn",), "books"),),
)

BOOK_AUTHORS = TableSpec(
    "book_authors",
    {"author_id": BIGINT, "isbn": BIGINT},
    primary_key=("author_id", "isbn"),
    foreign_keys=(
        ForeignKey(("author_id",), "authors"),
        ForeignKey(("isbn",), "books"),
    ),
)

LOANS = TableSpec(
    "loans",
    {
        "loan_id": BIGINT,
        "isbn": BIGINT,
        "copy_no": BIGINT,
        "member_id": BIGINT,
        "loan_date": DATE,
        "due_date": DATE,
        "return_date": DATE,
        "amount_due": MONEY,
    },
    primary_key=("loan_id",),
    serial_id="loan_id",
    checks={"dates": "due_date > loan_date AND return_date > loan_date"},
    unique_keys=(LOAN_BUSINESS_KEY, ONE_OPEN_LOAN),
    foreign_keys=(
        ForeignKey(COPY_KEY, "copies"),
        ForeignKey(("member_id",), "members"),
    ),
)

HOLDS = TableSpec(
    "holds",
    {
        "hold_id": BIGINT,
        "isbn": BIGINT,
        "copy_no": BIGINT,
        "member_id": BIGINT,
        "hold_date": DATE,
        "status": TEXT,
    },
    primary_key=("hold_id",),
    serial_id="hold_id",
    labels={"status": HOLD_STATUSES},
    unique_keys=(HOLD_BUSINESS_KEY,),
    foreign_keys=LOANS.foreign_keys,
)

DESK_REQUESTS = TableSpec(
    "desk_requests",
    {
        "request_id": BIGINT,
        "sent_at": TIMESTAMP,
        "kind": TEXT,
        "isbn": BIGINT,
        "copy_no": BIGINT,
        "member_id": BIGINT,
        "loan_date": DATE,
        "due_date": DATE,
        "return_date": DATE,
        "amount_due": MONEY,
        "hold_date": DATE,
        "status": TEXT,
        "omitted": ArrayType(TEXT),
    },
)

LOAN_EDITS = TableSpec(
    "loan_edits",
    {
        "edit_id": BIGINT,
        "edited_at": TIMESTAMP,
        "loan_id": BIGINT,
        "new_due_date": DATE,
        "new_return_date": DATE,
        "new_amount_due": MONEY,
    },
)

KEY_CHANGES = TableSpec(
    "key_changes",
    {
        "change_id": BIGINT,
        "kind": TEXT,
        "target_table": TEXT,
        "member_id": BIGINT,
        "author_id": BIGINT,
        "isbn": BIGINT,
        "copy_no": BIGINT,
        "new_member_id": BIGINT,
        "new_author_id": BIGINT,
        "new_isbn": BIGINT,
        "new_copy_no": BIGINT,
    },
)

LITERAL_ROWS = TableSpec(
    "literal_rows",
    {
        "row_id": BIGINT,
        "statement_id": BIGINT,
        "target_table": TEXT,
        "column_names": ArrayType(TEXT),
        "literals": ArrayType(TEXT),
    },
)

RECORD_SPECS: DataModel = {
    spec.name: spec
    for spec in (MEMBERS, BOOKS, AUTHORS, COPIES, BOOK_AUTHORS, LOANS, HOLDS)
}
FEED_SPECS: DataModel = {
    spec.name: spec for spec in (DESK_REQUESTS, LOAN_EDITS, KEY_CHANGES, LITERAL_ROWS)
}


def column_defaults(policy: Policy, today: str | None = None) -> dict[str, str]:
    """Return the default SQL expression for each loan and hold column that has one.

    ``today`` is a date expression that overrides the policy's date. The due date is computed from
    today even when the row supplies a different loan date.
    """
    today = today or f"DATE '{policy.today}'"
    return {
        "loan_date": today,
        "due_date": f"date_add({today}, {policy.loan_days})",
        "return_date": "NULL",
        "amount_due": "0",
        "status": "'active'",
    }
