"""Group chart of accounts codes used by the financial close."""

# Prefixes of reported group accounts; all other accounts are statistical.
ASSET = "A"
LIABILITY = "P"
RESULT = "R"

# Equity account for the year's net result, which duplicates the total of the P&L accounts.
RESULT_IN_EQUITY = "P8800000"

# Flow codes. Every reported flow starts with FLOW_PREFIX; analytical flows restate other flows.
FLOW_PREFIX = "F"
ANALYTICAL_FLOW_PREFIXES = ("FA", "FB")
OPENING_FLOW = "F00"
RESULT_FLOW = "F10"
CLOSING_FLOW = "F99"

# Code prefix of units within the reporting scope.
UNIT_PREFIX = "3"

# Partner code shared by all third parties.
THIRD_PARTY = "S9999"

# Audit ID under which ledger postings are reported.
LEDGER_AUDIT_ID = "0LIA01"

# Group reporting currency.
GROUP_CURRENCY = "EUR"

# Consolidation methods: line-by-line, equity method and excluded from consolidation.
LINE_BY_LINE_METHODS = ("Full", "Proportional")
FULL_METHOD = "Full"
EQUITY_METHOD = "Equity"
EXCLUDED_METHOD = "Not consolidated"

# Default labels for a scope without an alias and a partner without a consolidation method.
OTHER_SCOPE = "OTHER"
EXTERNAL_METHOD = "External"

# Source labels for the two row types in the reconciliation.
LEDGER_SOURCE = "SAP"
DIFFERENCE_SOURCE = "Differences"
