"""Accounting conventions shared by all jobs."""

ACTUAL = "Actual"
BUDGET = "Budget"

REVENUE = "Revenue"
COGS = "COGS"

# Placeholders for missing or unmatched keys, so that their amounts are reported instead of dropped.
UNMAPPED = "UNMAPPED"
UNASSIGNED = "UNASSIGNED"
UNKNOWN_REGION = "Unknown"

HEAD_OFFICE = "HQ"

# Groups whose amounts are negative in the source systems and positive in the fact table.
CREDIT_GROUPS = (REVENUE,)

# Groups that are subtracted from revenue to give EBIT. Unmapped postings count as cost until assigned.
COST_GROUPS = ("COGS", "Store Opex", "G&A", "UNMAPPED", "D&A")

# Lines of the P&L statement, in display order.
STATEMENT_LINES = (
    "Revenue",
    "COGS",
    "Store Opex",
    "G&A",
    "UNMAPPED",
    "D&A",
    "Below EBIT",
)

# Sort order of the groups in reporting tools. Unlike the statement, it puts UNMAPPED after D&A.
GROUP_DISPLAY_ORDER = (
    "Revenue",
    "COGS",
    "Store Opex",
    "G&A",
    "D&A",
    "UNMAPPED",
    "Below EBIT",
)

# Acronyms that stay uppercase in account names.
ACCOUNT_ACRONYMS = ("COGS",)

# Accepted posting date formats. Slash-separated dates are day first.
POSTING_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "d-MMM-yyyy")

# Allowed difference between a number quoted in a commentary and the value in its payload.
QUOTE_TOLERANCE = 0.15

# Ledger and point-of-sale revenue tie out when they differ by less than this amount.
TIE_OUT_TOLERANCE = 1

# Default close period, used when the caller does not specify one.
CLOSE_PERIOD = "2026-09"
