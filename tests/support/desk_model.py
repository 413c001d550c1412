"""Plain Python reference model that applies the lending rules one request at a time."""

from collections import Counter, defaultdict
from datetime import timedelta

from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import HOLD_STATUSES, HOLDS, LOANS
from lendframe.spec import TableSpec
from tests.support.tables import read_rows


def _copy_key(row):
    return row["isbn"], row["copy_no"]


def _business_key(spec, row):
    start_date = row["loan_date" if spec is LOANS else "hold_date"]
    return spec.name, *_copy_key(row), row["member_id"], start_date


def _is_on_or_before(end_date, start_date):
    return end_date is not None and start_date is not None and end_date <= start_date


class DeskModel:
    """In-memory loan and hold state, loaded from a table directory and updated per request."""

    def __init__(self, data_dir: str, policy: Policy = DEFAULT_POLICY) -> None:
        self.policy = policy
        self.members = {row["member_id"] for row in read_rows(data_dir, "members")}
        self.copies = {_copy_key(row) for row in read_rows(data_dir, "copies")}
        self.requests = {
            row["request_id"]: row for row in read_rows(data_dir, "desk_requests")
        }
        self.rows = {"loans": [], "holds": []}
        self._business_keys = set()
        self._out = defaultdict(list)
        self._open_loans = Counter()
        self._active_holds = Counter()
        self._last_id = Counter()
        for spec in (LOANS, HOLDS):
            for row in read_rows(data_dir, spec.name):
                self._store(spec, row)

    def play(self, *kinds: str) -> dict[int, str | None]:
        """Apply requests of the given kinds (default: all) and return reject reasons by request ID."""
        handlers = {
            "checkout": self._check_out,
            "hold": self._place_hold,
            "return": self._take_back,
        }
        return {
            request_id: handlers.get(row["kind"], lambda _: "ignored")(
                self._filled(row)
            )
            for request_id, row in sorted(self.requests.items())
            if not kinds or row["kind"] in kinds
        }

    def insert_anyway(self, spec: TableSpec, row: dict) -> str | None:
        """Insert a loan or hold even if it is invalid, and return its reject reason, if any."""
        reason = (self._check_out if spec is LOANS else self._place_hold)(dict(row))
        if reason:
            self._store(spec, dict(row))
        return reason

    def _filled(self, request):
        today = request["sent_at"].date()
        defaults = {
            "loan_date": today,
            "due_date": today + timedelta(days=self.policy.loan_days),
            "return_date": None,
            "amount_due": 0,
            "status": "active",
        }
        applied_defaults = {
            name: defaults[name]
            for name in request["omitted"] or []
            if name in defaults
        }
        return {**request, **applied_defaults, "today": today}

    def _store(self, spec, row):
        row.setdefault(spec.serial_id, self._last_id[spec.name] + 1)
        self._last_id[spec.name] = max(self._last_id[spec.name], row[spec.serial_id])
        self.rows[spec.name].append(row)
        if None not in _business_key(spec, row):
            self._business_keys.add(_business_key(spec, row))
        has_member = row["member_id"] is not None
        if spec is HOLDS and row["status"] == "active":
            self._active_holds[row["member_id"]] += has_member
        if spec is LOANS and row["return_date"] is None:
            self._open_loans[row["member_id"]] += has_member
            if None not in _copy_key(row):
                self._out[_copy_key(row)].append(row)

    def _insert(self, spec, request):
        if None not in _copy_key(request) and _copy_key(request) not in self.copies:
            return "unknown_copy"
        if (
            request["member_id"] is not None
            and request["member_id"] not in self.members
        ):
            return "unknown_member"
        self._store(spec, request)
        return None

    def _check_out(self, request):
        if self._open_loans[request["member_id"]] >= self.policy.loan_cap:
            return "loan_cap"
        end_dates = (request["due_date"], request["return_date"])
        if any(_is_on_or_before(end, request["loan_date"]) for end in end_dates):
            return "dates"
        if _business_key(LOANS, request) in self._business_keys:
            return "business_key"
        if request["return_date"] is None and self._out[_copy_key(request)]:
            return "copy_out"
        return self._insert(LOANS, request)

    def _place_hold(self, request):
        if request["status"] not in (None, *HOLD_STATUSES):
            return "status"
        if request["status"] == "active" and not self._out[_copy_key(request)]:
            return "not_out"
        if self._active_holds[request["member_id"]] >= self.policy.hold_cap:
            return "hold_cap"
        if _business_key(HOLDS, request) in self._business_keys:
            return "business_key"
        return self._insert(HOLDS, request)

    def _take_back(self, request):
        open_loans = self._out[_copy_key(request)]
        today = request["today"]
        if not open_loans:
            return "not_out"
        if any(_is_on_or_before(today, loan["loan_date"]) for loan in open_loans):
            return "dates"
        for loan in self._out.pop(_copy_key(request)):
            self._open_loans[loan["member_id"]] -= loan["member_id"] is not None
            loan.update(return_date=today, closed_by=request["request_id"])
            if loan["due_date"] is not None and loan["amount_due"] is not None:
                days_overdue = max(today.day - loan["due_date"].day, 0)
                loan["amount_due"] += self.policy.daily_fine * days_overdue
        return None
