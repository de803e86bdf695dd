"""Generate a synthetic dataset with a high proportion of edge cases.

Values are sampled from small pools to produce duplicate keys, offsetting amounts and ties. The pools include
nulls, empty strings, padded and lower-case codes, deliberately malformed dates and amounts, and characters
that sort differently in UTF-8 and UTF-16.
"""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    ALIASES,
    file_row,
    ledger_line,
    scope_row,
    snapshot_row,
    write_tables,
)
from tieout.layouts import BREAKDOWNS

EMOJI = "\N{GRINNING FACE}"
KATAKANA = "\N{HALFWIDTH KATAKANA LETTER A}"
UNITS = (
    ["3001"] * 6
    + ["3002"] * 4
    + ["3003", "3004", "3001 ", f"3{EMOJI}", f"3{KATAKANA}", "4001"]
)
EDGE_CASE_CODES = [None, "", "S9999", "s9999", "7777"]
ACCOUNTS = (
    ["R1"] * 5 + ["R2"] * 3 + ["A1", "A1", "P1", "P8800000", "r1", "X1", "", None]
)
FLOWS = ["F99"] * 8 + [
    "F00",
    "F10",
    "F10",
    "F20",
    "F20",
    "FA1",
    "FB",
    "F",
    "f99",
    "X10",
    "",
    None,
]
SNAPSHOT_AMOUNTS = [
    "0",
    "1",
    "-1",
    "2",
    "3",
    "-5",
    "10",
    "0.005",
    "0.015",
    "-0.125",
    "0.994",
    "1000.000001",
    None,
]

CURRENCIES = ["USD", "USD", "USD", "GBP", "EUR", "usd", "USD ", None]
RATES = [None, *map(Decimal, ["0", "-1", "0.5", "1.125", "0.333333"])]

VALID_AMOUNTS = [
    "1",
    "-1.00",
    "2",
    "-2.0",
    "3",
    "5.000000",
    "-5",
    "0",
    "-0.00",
    "1,0",
    ",7,",
    "0.333333",
    None,
]
INVALID_AMOUNTS = [
    "",
    " 1",
    "1\n",
    "+1",
    "1.",
    ".5",
    "1e3",
    "12.5-",
    "1.2345678",
    "1" * 19,
    "\N{ARABIC-INDIC DIGIT ONE}",
]
EDGE_CASE_DATES = [
    "2019/12/31",
    "1/1/2021",
    "2020-2-29",
    "1900/1/1",
    "9999-12-31",
    "2020/3/16",
    "2020/02/16",
    "2020/2/15",
]
INVALID_DATES = [
    None,
    "",
    "31/02/2020",
    "03/25/2020",
    "43894",
    "1899/12/31",
    "2020/03-01",
    " 2020/03/01",
    "2020/03/01\n",
]
TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "NA",
    "#hash",
    "Straße",
]
ARRIVAL_TIMES = [
    datetime(2020, 3, 20, 23, 59, 59, tzinfo=UTC),
    datetime(2020, 3, 21, tzinfo=UTC),
    datetime(2020, 5, 1, tzinfo=UTC),
    datetime(2020, 10, 1, tzinfo=UTC),
    datetime(2020, 10, 15, tzinfo=UTC),
    datetime(2021, 3, 20, 12, tzinfo=UTC),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def with_edge_cases(default, *edge_cases):
        return default if rng.random() < 0.93 else choice(edge_cases)

    def random_snapshot_row():
        month = with_edge_cases(rng.randint(1, 12), 0, 13, -1)
        breakdowns = {
            choice(BREAKDOWNS): choice(["x", "y", ""])
            for _ in range(choice([0] * 8 + [1, 1, 2]))
        }
        codes = {
            "d_ca": with_edge_cases("ACT", None, "BUD"),
            "d_pe": with_edge_cases("2020-01-01", None, "x"),
            "d_au": with_edge_cases("0LIA01", None, "1"),
        }
        partner = choice([None] * 12 + UNITS + EDGE_CASE_CODES)
        unit = with_edge_cases(choice(UNITS), None, "")
        return snapshot_row(
            month,
            unit,
            choice(ACCOUNTS),
            choice(FLOWS),
            partner,
            choice(SNAPSHOT_AMOUNTS),
            **codes,
            **breakdowns,
        )

    def random_date():
        month = rng.randint(1, 12) if rng.random() < 0.5 else 3
        day = choice([1, 1, 2, 15, 28])
        date_str = choice(
            [f"2020/{month:02}/{day:02}", f"{day}/{month}/2020", f"2020-{month}-{day}"]
        )
        return with_edge_cases(
            with_edge_cases(date_str, *EDGE_CASE_DATES), *INVALID_DATES
        )

    def random_ledger_line():
        amount = with_edge_cases(
            choice(VALID_AMOUNTS), *INVALID_AMOUNTS, "1,234,567,890,123.456789"
        )
        document_numbers = [None, *map(str, range(150))]
        return ledger_line(
            with_edge_cases(choice(UNITS), *EDGE_CASE_CODES),
            choice(["600"] * 6 + ["0600", "601", "602", "603", "604", "999", "", None]),
            choice(
                [None] * 8
                + UNITS
                + EDGE_CASE_CODES
                + ["3002.0", "3002.0.0", "nan", "nan.0", "3.05", ".0", "3002.0\n"]
            ),
            random_date(),
            amount,
            amount_doc=with_edge_cases(amount, *VALID_AMOUNTS, *INVALID_AMOUNTS),
            amount_gl=with_edge_cases(amount, *VALID_AMOUNTS, *INVALID_AMOUNTS),
            source_file=choice(["a.csv", "B.csv", f"{EMOJI}.csv", f"{KATAKANA}.csv"]),
            received_at=choice(ARRIVAL_TIMES),
            entry_date=random_date(),
            document_number=choice(document_numbers),
            reversed_with=with_edge_cases(None, *document_numbers, "nowhere", "gone"),
            reference_no=with_edge_cases("INV-1", None, "", "INV-2"),
            document_currency=with_edge_cases("EUR", None, "USD"),
            local_currency=with_edge_cases("EUR", None, "USD"),
            item_no=with_edge_cases("1", None, ""),
            order_no=with_edge_cases(None, "01", "1", ""),
            profit_center=choice([None, "", "UNASSIGNED", "Z", EMOJI, KATAKANA]),
            user_name=with_edge_cases("CLERK", None, "OTHER"),
            line_text=choice(TEXTS),
        )

    def random_scope_row(month, unit):
        scope = with_edge_cases(
            "GRP-N" if month < 7 else "GRP-S", None, "grp-n", "N", "GRP-S", "REST"
        )
        conso_pct = with_edge_cases(
            "100", None, "100%", "33.33", "50.5%", "1.234", "1000", " 50", "50\n"
        )
        return scope_row(
            month,
            unit,
            "NO-ALIAS" if unit == "3003" else scope,
            with_edge_cases("Full", None, "Equity"),
            conso_pct=conso_pct,
        )

    vendor_lines = [
        ledger_line(partner=partner, vendor_no="V1")
        for partner in ["3002"] * 8 + [None] * 2
    ]
    customer_lines = [
        ledger_line(partner=partner, customer_no="V2")
        for partner in ["3002"] * 7 + [None] * 2
    ]
    candidate_scope_rows = [
        random_scope_row(month, unit)
        for month in range(14)
        for unit in [*sorted(set(UNITS)), "S9999", None]
    ]
    scope_rows = [row for row in candidate_scope_rows if rng.random() < 0.85] + [
        random_scope_row(rng.randint(1, 12), choice(UNITS)) for _ in range(15)
    ]
    rng.shuffle(scope_rows)
    fixed_seed_choice = random.Random(1).choice
    for row in scope_rows:
        row |= {
            "d_cu": fixed_seed_choice(CURRENCIES),
            "fin_pct": fixed_seed_choice(
                ["80", "66.667", "50%", "100", "101", "", None]
            ),
        }
    exchange_rates = [
        {
            "rate_id": rate_id,
            "currency": fixed_seed_choice(CURRENCIES),
            "rate_month": fixed_seed_choice(
                [
                    None,
                    date(2019, 12, 1),
                    *(date(2020, month, 1) for month in (2, 3, 7, 12)),
                ]
            ),
            **{
                column: fixed_seed_choice(RATES)
                for column in ("average_rate", "closing_rate")
            },
        }
        for rate_id in range(40)
    ]
    account_mappings = [
        ("600", "R1"),
        ("601", "R2"),
        ("601", "R2"),
        ("602", "R1"),
        ("602", "A1"),
        ("603", None),
        (None, "R1"),
    ]
    package_paths = [
        "a/pk 3M.csv",
        "a/pk 03M b.csv",
        "a/x 13M 010M 2M",
        "a/b/pk 1M",
        "a 5M/notes",
        "pk 12M",
        "c/pk 3m",
        "d/ 0M",
    ]
    return write_tables(
        folder,
        package_lines=[random_snapshot_row() for _ in range(2500)],
        package_resubmissions=[
            {
                **random_snapshot_row(),
                "submission_id": rng.randint(1, 2),
                "submitted_at": choice(ARRIVAL_TIMES[:2]),
            }
            for _ in range(120)
        ],
        ledger_lines=[random_ledger_line() for _ in range(2500)]
        + vendor_lines
        + customer_lines
        + [ledger_line(day=None, source_file="all bad.csv")],
        scope_rows=scope_rows,
        exchange_rates=exchange_rates,
        account_map=[
            {"sap_local": source, "sap_cons": target}
            for source, target in [*account_mappings, ("604", None), ("604", "R2")]
        ],
        scope_aliases=[*ALIASES, {"scope_name": "REST", "scope_code": "OTHER"}],
        package_files=[file_row(path, b"") for path in package_paths],
        scope_workbooks=[file_row("e/scope 7M.xlsx", b"")],
        ledger_workbooks=[
            file_row(path, b"")
            for path in ("a/gl.xlsx", "a/gl.xlsm", "a/GL.xlsx", "a/old.xlsx", "x")
        ],
        staged_files=[file_row("a/old.csv", b"")],
    )
