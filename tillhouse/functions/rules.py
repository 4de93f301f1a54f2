"""Business rules shared by the warehouse, reports and streaming jobs."""

from __future__ import annotations

STORE_KEY = ("location_id",)
STORE_DAY_KEY = ("location_id", "business_date")

# Exports are loaded in order of store, business date and line number. When a record appears more
# than once, the later occurrence is a correction of the earlier one.
LOAD_ORDER = (*STORE_DAY_KEY, "line_no")

# Default labels for missing names.
UNSPECIFIED = "Unspecified"
UNKNOWN_ITEM = "Unknown Item"
UNKNOWN_GUEST = "N/A"

DAY_FOLDER = "concat(location_id, '/', replace(CAST(business_date AS string), '-', ''))"
REVENUE_CENTER_NAME = f"coalesce(revenue_center, '{UNSPECIFIED}')"
REVENUE_CENTER_ID = f"concat(location_id, ':', {REVENUE_CENTER_NAME})"

# The export's refund flag is unreliable, so use the refund amount instead.
IS_REFUNDED = "coalesce(refund_amount > 0, false)"
IS_NOT_VOIDED = "NOT (voided <=> true)"
IS_SUCCESSFUL_PAYMENT = "coalesce(status NOT IN ('DENIED', 'VOIDED'), true)"
IS_MEMBER = "(loyalty_status <=> 'active')"
