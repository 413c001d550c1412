"""Plain Python reference model that applies loan corrections sequentially."""

COPY = ("isbn", "copy_no")
BUSINESS_KEY = ("isbn", "copy_no", "member_id", "loan_date")
REPORTED_COLUMNS = ("isbn", "copy_no", "member_id", "due_date", "return_date")


def has_matching_key(loan, rows, key):
    return any(
        all(loan[c] is not None and loan[c] == row[c] for c in key) for row in rows
    )


def find_first_violation(loan, other_loans, tables):
    end_dates = [
        end
        for end in (loan["due_date"], loan["return_date"])
        if end and loan["loan_date"]
    ]
    open_loans = [other for other in other_loans if other["return_date"] is None]
    has_copy = all(loan[c] is not None for c in COPY)
    has_member = loan["member_id"] is not None
    violations = {
        "dates": any(end <= loan["loan_date"] for end in end_dates),
        "business_key": has_matching_key(loan, other_loans, BUSINESS_KEY),
        "copy_out": loan["return_date"] is None
        and has_matching_key(loan, open_loans, COPY),
        "unknown_copy": has_copy and not has_matching_key(loan, tables["copies"], COPY),
        "unknown_member": has_member
        and not has_matching_key(loan, tables["members"], ["member_id"]),
    }
    return next((rule for rule, is_violated in violations.items() if is_violated), None)


def apply_corrections_sequentially(tables, corrections):
    """Yield each correction's edit ID, loan ID, ``reject_reason`` and resulting loan values."""
    loans = {loan["loan_id"]: loan for loan in tables["loans"]}
    columns_by_kind = {
        "reopen": ("due_date", "return_date"),
        "copy": COPY,
        "member": ("member_id",),
    }
    for correction in corrections:
        loan_id = correction["loan_id"]
        updates = {
            column: correction.get(column)
            for column in columns_by_kind[correction["kind"]]
        }
        other_loans = [loan for other_id, loan in loans.items() if other_id != loan_id]
        reason = find_first_violation(loans[loan_id] | updates, other_loans, tables)
        loans[loan_id] = loans[loan_id] | ({} if reason else updates)
        yield correction["edit_id"], loan_id, reason, *(
            loans[loan_id][column] for column in REPORTED_COLUMNS
        )
