"""Column definitions and file header mappings for all inputs and outputs.

Inside the library all columns have snake_case names; headers appear only at sources and sinks.
"""

from collections.abc import Mapping
from dataclasses import dataclass

# Strings that represent a missing value in source files.
NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "nan")


@dataclass(frozen=True)
class Layout:
    """The expected columns of a file type, each mapped to its header."""

    headers: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def required_headers(self) -> list[str]:
        return [
            header
            for column, header in self.headers.items()
            if column not in self.optional
        ]

    @property
    def optional_headers(self) -> list[str]:
        return [self.headers[column] for column in self.optional]


# Breakdown dimensions of a reporting package. All are null on total rows.
CLIENT_PRODUCT_BREAKDOWNS = ("d_clientes", "d_produtos")
OTHER_BREAKDOWNS = ("d_t2", "d_le", "d_nu", "d_dest", "d_area", "d_mu", "d_pmu")
BREAKDOWNS = CLIENT_PRODUCT_BREAKDOWNS + OTHER_BREAKDOWNS

# A reporting package's headers are its column names in upper case.
PACKAGE_CODES = (
    "d_ca",
    "d_dp",
    "d_pe",
    "d_ru",
    "d_oru",
    "d_ac",
    "d_fl",
    "d_au",
    "d_t1",
    *BREAKDOWNS,
)
PACKAGE = Layout({column: column.upper() for column in (*PACKAGE_CODES, "p_amount")})

# Headers of the monthly unit master.
SCOPE = Layout(
    {
        "unit_code": "Reporting unit (code)",
        "unit_name": "Reporting unit (description)",
        "conso_method": "Revised method (Closing)",
        "conso_pct": "Revised Conso. (Closing)",
        "own_pct": "Revised Own. Int. (Closing)",
        "fin_pct": "Revised Fin. Int. (Closing)",
        "scope_name": "Scope",
        "d_cu": "D_CU",
    }
)

# Headers of the local-to-group account mapping.
ACCOUNT_MAP = Layout({"sap_local": "SAP_Local", "sap_cons": "SAP_CONS"})

# Headers of a general-ledger export, in output column order.
LEDGER = Layout(
    {
        "amount_local": "Amount in local currency",
        "line_text": "Text",
        "trading_partner": "Trading partner",
        "gl_account": "G/L Account",
        "profit_center": "Profit Center",
        "amount_doc": "Amount in doc. curr.",
        "order_no": "Order",
        "fiscal_period": "Year/month",
        "company_code": "Company Code",
        "wbs_element": "WBS element",
        "purchasing_document": "Purchasing Document",
        "material": "Material",
        "amount_gl": "General ledger amount",
        "assignment_no": "Assignment",
        "flow_type": "Flow Type",
        "document_date": "Document Date",
        "document_number": "Document Number",
        "document_type": "Document type",
        "user_name": "User Name",
        "account_no": "Account",
        "cost_center": "Aggregate Cost Center",
        "asset_no": "Asset",
        "customer_no": "Customer",
        "vendor_no": "Vendor",
        "document_currency": "Document currency",
        "header_text": "Document Header Text",
        "entry_date": "Entry Date",
        "local_currency": "Local Currency",
        "posting_date": "Posting Date",
        "reference_no": "Reference",
        "reversed_with": "Reversed with",
        "item_no": "Item",
    },
    optional=(
        "profit_center",
        "flow_type",
        "account_no",
        "cost_center",
        "asset_no",
        "customer_no",
        "vendor_no",
        "item_no",
    ),
)
LEDGER_AMOUNTS = ("amount_local", "amount_doc", "amount_gl")

# The unique key of a source ledger line, and the sort key that defines book order.
LINE_ID = ("source_file", "row_idx")
BOOK_ORDER = ("pe", *LINE_ID)

# Ledger columns that are renamed to their reporting package equivalents.
LEDGER_TO_PACKAGE = {
    "amount_local": "p_amount",
    "trading_partner": "t1",
    "company_code": "ru",
    "posting_date": "pe",
}
POSTING_COLUMNS = tuple(
    LEDGER_TO_PACKAGE.get(column, column) for column in LEDGER.columns
)

# Unit, group account, flow, audit ID and partner. Together with the scope, these form the key of a reported amount.
DIMENSIONS = ("ru", "ac", "fl", "au", "t1")
KEY = (*DIMENSIONS, "scope_code")
PERIOD_KEY = (*KEY, "pe")

UNIT_ATTRIBUTES = (
    "unit_name",
    "conso_method",
    "conso_pct",
    "own_pct",
    "fin_pct",
    "scope_code",
    "d_cu",
)

MONTHLY_PACKAGE_COLUMNS = (*DIMENSIONS, "p_amount", "scope_code", "pe")
ENRICHED_LEDGER_COLUMNS = (
    *POSTING_COLUMNS,
    "au",
    "ac",
    *UNIT_ATTRIBUTES,
    "t1_method",
    "fl",
)

# Headers of the published CSV files.
OUTPUT_HEADERS = {
    **LEDGER.headers,
    **SCOPE.headers,
    **{column: column.upper() for column in (*DIMENSIONS, "pe", "p_amount")},
    "scope_code": "Scope",
    "t1_method": "T1 Revised method (Closing)",
    "row_source": "Source",
}
