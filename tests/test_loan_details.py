"""Test the denormalized loan table when no input is small enough to broadcast."""

from lendframe import open_store
from lendframe.plans.loading.exports import loan_details
from tests.support.plans import scaled_down_session, shuffled_rows
from tests.support.tables import book, copy, loan, member


def test_three_joins_shuffle_loans_at_most_twice(spark, library):
    tables = library(
        members=map(member, range(10)),
        books=map(book, range(10)),
        copies=[copy(isbn, 1) for isbn in range(10)],
        loans=[loan(n, n % 10, 1, n % 7) for n in range(1000)],
    )
    details = loan_details(
        open_store(scaled_down_session(spark, task_rows=100), tables.root)
    )
    assert details.count() == 1000
    assert shuffled_rows(details) < 2 * 1000 + 100
