"""Lending rules and their rejection reasons, in order of precedence."""

from lendframe.operators.constraints import get_value_violation_conditions
from lendframe.operators.quota import Limit
from lendframe.policy import Policy
from lendframe.schema import (
    COPY_KEY,
    HOLD_BUSINESS_KEY,
    HOLDS,
    IS_ACTIVE,
    IS_OPEN,
    LOAN_BUSINESS_KEY,
    LOANS,
)

UNIQUE_LOAN_LIMIT = Limit("business_key", LOAN_BUSINESS_KEY.columns)
UNIQUE_HOLD_LIMIT = Limit("business_key", HOLD_BUSINESS_KEY.columns)
COPY_OUT_LIMIT = Limit("copy_out", COPY_KEY, takes=IS_OPEN, tested=IS_OPEN)

# A bare column name refers to the flag for the limit of that name, or to an orphan flag.
CHECKOUT_REJECT_CONDITIONS = {
    "loan_cap": "loan_cap",
    "dates": get_value_violation_conditions(LOANS)["dates"],
    "business_key": "business_key",
    "copy_out": "copy_out",
    "unknown_copy": "not_in_copies",
    "unknown_member": "not_in_members",
}
HOLD_REJECT_CONDITIONS = {
    "status": get_value_violation_conditions(HOLDS)["status"],
    "not_out": f"{IS_ACTIVE} AND NOT copy_out",
    "hold_cap": "hold_cap",
    "business_key": "business_key",
    "unknown_copy": "not_in_copies",
    "unknown_member": "not_in_members",
}


def loan_cap(policy: Policy) -> Limit:
    """Return the per-member open loan limit. At the cap, even already returned loans are rejected."""
    return Limit("loan_cap", ("member_id",), policy.loan_cap, takes=IS_OPEN)


def hold_cap(policy: Policy) -> Limit:
    """Return the per-member active hold limit. At the cap, new holds of any status are rejected."""
    return Limit("hold_cap", ("member_id",), policy.hold_cap, takes=IS_ACTIVE)
