"""Column layout of the quote feed and of the tables built from it."""

from __future__ import annotations

from dataclasses import dataclass

# Header line of a quote CSV file, in file order.  Three headers carry a
# leading space in the files as delivered; they are matched after stripping.
CSV_HEADERS = (
    "QuoteRef", "CustomerRef", "Application Ref", "Loan Ref", "type",
    "previous loan ref", " income", " mortgage", " bills", "postcode",
    "phone number", "Brand", "Value", "Term", "Income_Check_id", "Income_Check",
    "Mortgage_check_id", "Mortgage_check", "Bills_Check_id", "Bills_Check",
    "Status", "Time",
)

# Raw table columns: the CSV columns under snake-case names, all text, in
# file order, followed by the load time stamped on every row of a load.
RAW_TEXT_COLUMNS = (
    "quote_ref", "customer_ref", "application_ref", "loan_ref", "loan_type",
    "previous_loan_ref", "income", "mortgage", "bills", "postcode",
    "phone_number", "brand", "loan_value", "loan_term", "income_check_id",
    "income_check", "mortgage_check_id", "mortgage_check", "bills_check_id",
    "bills_check", "status", "quote_time",
)
LOAD_TIME = "load_timestamp"
RAW_COLUMNS = RAW_TEXT_COLUMNS + (LOAD_TIME,)

HEADER_TO_RAW = dict(zip((h.strip() for h in CSV_HEADERS), RAW_TEXT_COLUMNS))

# The text that stands for a missing value in the sentinel columns.
NULL_SENTINEL = "Null"


@dataclass(frozen=True)
class StagedColumn:
    """How one raw text column becomes one typed staging column."""

    raw: str
    name: str
    kind: str  # "text", "int", "bool" or "time"
    sentinel: bool = False


STAGING_SPEC = (
    StagedColumn("quote_ref", "quote_ref", "text"),
    StagedColumn("customer_ref", "customer_ref", "text"),
    StagedColumn("application_ref", "application_ref", "text", True),
    StagedColumn("loan_ref", "loan_ref", "text", True),
    StagedColumn("loan_type", "loan_type", "text"),
    StagedColumn("previous_loan_ref", "previous_loan_ref", "text", True),
    StagedColumn("income", "income", "int"),
    StagedColumn("mortgage", "mortgage", "int"),
    StagedColumn("bills", "bills", "int"),
    StagedColumn("postcode", "postcode", "text"),
    StagedColumn("phone_number", "phone_number", "text"),
    StagedColumn("brand", "brand", "text"),
    StagedColumn("loan_value", "loan_value", "int"),
    StagedColumn("loan_term", "loan_term", "int"),
    StagedColumn("income_check_id", "income_check_id", "int", True),
    StagedColumn("income_check", "income_check", "bool", True),
    StagedColumn("mortgage_check_id", "mortgage_check_id", "int", True),
    StagedColumn("mortgage_check", "mortgage_check", "bool", True),
    StagedColumn("bills_check_id", "bills_check_id", "int", True),
    StagedColumn("bills_check", "bills_check", "bool", True),
    StagedColumn("status", "status", "text"),
    StagedColumn("quote_time", "event_timestamp", "time"),
)

STAGING_COLUMNS = tuple(c.name for c in STAGING_SPEC) + (LOAD_TIME,)

FACT_QUOTE_COLUMNS = (
    "quote_ref", "customer_ref", "loan_type", "brand", "loan_value",
    "loan_term", "event_timestamp", "load_timestamp",
)

DIM_APPLICATIONS_COLUMNS = (
    "quote_ref", "application_ref", "loan_ref", "previous_loan_ref",
    "income_check_id", "income_check", "mortgage_check_id", "mortgage_check",
    "bills_check_id", "bills_check", "status", "event_timestamp",
    "load_timestamp",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_ref", "income", "mortgage", "bills", "postcode", "phone_number",
    "event_timestamp", "load_timestamp",
)

APPLICATION_AGG_COLUMNS = (
    "quote_ref", "application_ref", "customer_ref", "brand", "loan_type",
    "status", "previous_loan_ref", "first_loan_ref_in_series",
    "income_check_id", "income_check", "mortgage_check_id", "mortgage_check",
    "bills_check_id", "bills_check", "event_timestamp",
)

# The two brands the customer report breaks out, and the loan types it
# counts, with the column stem each one gets.
REPORT_BRANDS = ("Fernway", "Tallow")
REPORT_LOAN_TYPES = (("New", "new"), ("TopUp", "topup"), ("Repeat", "repeat"))

DISBURSED = "Disbursed"
CANCELLED = "Cancelled"
