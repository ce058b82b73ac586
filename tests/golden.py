"""A small quote file of two customers, written for the tests.

Anna (C00000000071) borrows from Tallow and tops up; Ben (C00000000072) is
refused once, cancels one loan and takes another.  Every value is made up.
"""

from __future__ import annotations

from datetime import datetime, timezone

from quoteflow.schema import RAW_TEXT_COLUMNS

LOAD_1 = datetime(2020, 10, 1, 5, 30, tzinfo=timezone.utc)
LOAD_2 = datetime(2020, 10, 2, 5, 30, tzinfo=timezone.utc)

ANNA, BEN = "C00000000071", "C00000000072"

# customer, brand, loan type, status, application, loan, previous loan, income, time;
# None is an empty row, and a number is a row that keeps only this bills check id
LINES = [
    (ANNA, "Tallow", "New", "Null", "Null", "Null", "Null", 21000, "5/2/2020 9:15"),
    (ANNA, "Tallow", "New", "Refer", "AP71A", "Null", "Null", 21000, "06/02/2020 10:00"),
    (ANNA, "Tallow", "New", "Pass", "AP71A", "Null", "Null", 21000, "07/02/2020 09:00"),
    (ANNA, "Tallow", "New", "Disbursed", "AP71A", "LN710", "Null", 21000, "09/02/2020 16:30"),
    (BEN, "Fernway", "New", "Null", "Null", "Null", "Null", 30000, "01/03/2020 08:00"),
    (BEN, "Fernway", "New", "Fail", "AP72A", "Null", "Null", 30000, "02/03/2020 08:30"),
    None,
    None,
    (ANNA, "Tallow", "TopUp", "Pass", "AP71B", "Null", "LN710", 23500, "14/07/2020 11:00"),
    (ANNA, "Tallow", "TopUp", "Disbursed", "AP71B", "LN711", "LN710", 23500, "20/07/2020 12:45"),
    (BEN, "Tallow", "Repeat", "Cancelled", "AP72B", "LN720", "Null", 30000, "18/08/2020 17:20"),
    (BEN, "Fernway", "New", "Disbursed", "AP72C", "LN721", "Null", 31000, "03/09/2020 13:05"),
    5501,
]
QUOTES = sum(isinstance(line, tuple) for line in LINES)


def sample_rows() -> list[dict]:
    """The raw rows in file order; quotes are numbered QT00001, QT00002 and so on."""
    rows, number = [], 0
    for line in LINES:
        row = dict.fromkeys(RAW_TEXT_COLUMNS)
        if isinstance(line, int):
            row["bills_check_id"] = str(line)
        elif line:
            number += 1
            customer, brand, kind, status, application, loan, previous, income, when = line
            checked = application != "Null"
            row |= {
                "quote_ref": f"QT{number:05d}", "customer_ref": customer, "brand": brand, "loan_type": kind,
                "status": status, "application_ref": application, "loan_ref": loan,
                "previous_loan_ref": previous, "income": str(income), "mortgage": "95000", "bills": "640",
                "postcode": "ZX9 8YW", "phone_number": "07000111222", "loan_value": "2500", "loan_term": "36",
                "quote_time": when,
            } | {f"{c}_check_id": str(number) if checked else "Null" for c in ("income", "mortgage", "bills")} \
              | {f"{c}_check": "TRUE" if checked else "Null" for c in ("income", "mortgage", "bills")}
        rows.append(row)
    return rows


def raw_frame(spark, rows, load_time):
    """Raw rows as a DataFrame with one load time."""
    data = [tuple(r.get(c) for c in RAW_TEXT_COLUMNS) + (load_time,) for r in rows]
    schema = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS) + ", load_timestamp timestamp"
    return spark.createDataFrame(data, schema)
