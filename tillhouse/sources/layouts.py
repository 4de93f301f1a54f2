"""The daily exports of the point-of-sale system: file names, headers and what each cell holds."""

from __future__ import annotations

from dataclasses import dataclass, field

from tillhouse.functions.cells import (
    BOOLEAN,
    DURATION,
    ID,
    MONEY,
    QUANTITY,
    TEXT,
    TIMESTAMP,
    INTEGER,
    CellType,
)


@dataclass(frozen=True)
class Field:
    """An export column. `other_header` is the fallback for files that lack `header`."""

    name: str
    header: str
    cell: CellType = TEXT
    other_header: str | None = None


@dataclass(frozen=True)
class Layout:
    """The layout of one export type. The first field is the record key."""

    table: str
    file_name: str
    fields: tuple[Field, ...] = field(repr=False, compare=False)

    @property
    def key(self) -> str:
        """The name of the record key column."""
        return self.fields[0].name

    @property
    def table_schema(self) -> str:
        """The DDL schema of the Parquet table that holds this export's raw, uncleaned columns."""
        metadata_ddl = "location_id string, business_date date, line_no bigint, arrived_at timestamp_ntz"
        field_ddls = (
            f"{f.name} {'bigint' if f.cell is ID else 'string'}" for f in self.fields
        )
        return ", ".join([metadata_ddl, *field_ddls])


ORDERS = Layout(
    "order_details",
    "OrderDetails.csv",
    (
        Field("order_id", "Order Id", ID),
        Field("location_name", "Location"),
        Field("order_number", "Order #", INTEGER),
        Field("checks", "Checks", INTEGER),
        Field("opened_at", "Opened", TIMESTAMP),
        Field("guest_count", "# of Guests", INTEGER),
        Field("tab_name", "Tab Names"),
        Field("server_name", "Server"),
        Field("table_label", "Table"),
        Field("revenue_center", "Revenue Center"),
        Field("dining_area", "Dining Area"),
        Field("service_period", "Service"),
        Field("dining_option", "Dining Options"),
        Field("discount_amount", "Discount Amount", MONEY),
        Field("amount", "Amount", MONEY),
        Field("tax", "Tax", MONEY),
        Field("tip", "Tip", MONEY),
        Field("gratuity", "Gratuity", MONEY),
        Field("total", "Total", MONEY),
        Field("voided", "Voided", BOOLEAN),
        Field("paid_at", "Paid", TIMESTAMP),
        Field("closed_at", "Closed", TIMESTAMP),
        Field("duration", "Duration (Opened to Paid)", DURATION),
        Field("order_source", "Order Source"),
    ),
)

PAYMENTS = Layout(
    "payment_details",
    "PaymentDetails.csv",
    (
        Field("payment_id", "Payment Id", ID),
        Field("order_id", "Order Id", ID),
        Field("check_id", "Check Id", ID),
        Field("check_number", "Check #", INTEGER),
        Field("paid_at", "Paid Date", TIMESTAMP),
        Field("tab_name", "Tab Name"),
        Field("server_name", "Server"),
        Field("dining_option", "Dining Option"),
        Field("house_account_number", "House Acct #"),
        Field("amount", "Amount", MONEY),
        Field("tip", "Tip", MONEY),
        Field("gratuity", "Gratuity", MONEY),
        Field("total", "Total", MONEY, other_header="PaymentAmount"),
        Field("swiped_amount", "Swiped Card Amount", MONEY),
        Field("keyed_amount", "Keyed Card Amount", MONEY),
        Field("refund_mark", "Refunded"),
        Field("refunded_at", "Refund Date", TIMESTAMP),
        Field("refund_amount", "Refund Amount", MONEY),
        Field("refund_tip_amount", "Refund Tip Amount", MONEY),
        Field("void_user", "Void User"),
        Field("void_date", "Void Date", TIMESTAMP),
        Field("status", "Status"),
        Field("payment_type", "Type"),
        Field("drawer_name", "Cash Drawer"),
        Field("card_type", "Card Type"),
        Field("email", "Email"),
        Field("phone", "Phone"),
        Field("card_last4", "Last 4 Card Digits"),
        Field("payment_source", "Source"),
        Field("gift_card_last4", "Last 4 Gift Card Digits"),
        Field("gift_card_first5", "First 5 Gift Card Digits"),
    ),
)

ITEMS = Layout(
    "item_selections",
    "ItemSelectionDetails.csv",
    (
        Field("item_selection_id", "Item Selection Id", ID),
        Field("order_id", "Order Id", ID),
        Field("order_number", "Order #", INTEGER),
        Field("check_id", "Check Id", ID),
        Field("menu_item_id", "Item Id", ID),
        Field("menu_item_name", "Menu Item"),
        Field("menu_subgroup", "Menu Subgroup(s)"),
        Field("menu_group", "Menu Group"),
        Field("menu_name", "Menu"),
        Field("sales_category", "Sales Category"),
        Field("dining_option", "Dining Option"),
        Field("tab_name", "Tab Name"),
        Field("gross_price", "Gross Price", MONEY),
        Field("discount", "Discount", MONEY),
        Field("net_price", "Net Price", MONEY),
        Field("qty", "Qty", QUANTITY),
        Field("tax", "Tax", MONEY),
        Field("voided", "Void?", BOOLEAN),
        Field("is_deferred", "Deferred", BOOLEAN),
        Field("tax_exempt", "Tax Exempt", BOOLEAN),
        Field("tax_mode", "Tax Inclusion Option"),
        Field("dining_option_tax", "Dining Option Tax"),
    ),
)

MODIFIERS = Layout(
    "modifier_selections",
    "ModifiersSelectionDetails.csv",
    (
        Field("modifier_selection_id", "Modifier Id", ID),
        Field("item_selection_id", "Item Selection Id", ID),
        Field("order_id", "Order Id", ID),
        Field("check_id", "Check Id", ID),
        Field("modifier_id", "Master Id", ID),
        Field("modifier_name", "Modifier"),
        Field("option_group_id", "Option Group ID", ID),
        Field("option_group_name", "Option Group Name"),
        Field("parent_item_id", "Parent Menu Selection Item ID", ID),
        Field("parent_item_name", "Parent Menu Selection"),
        Field("sales_category", "Sales Category"),
        Field("gross_price", "Gross Price", MONEY),
        Field("discount", "Discount", MONEY),
        Field("net_price", "Net Price", MONEY),
        Field("qty", "Qty", QUANTITY),
        Field("voided", "Void?", BOOLEAN),
    ),
)

SHIFTS = Layout(
    "time_entries",
    "TimeEntries.csv",
    (
        Field("time_entry_id", "Id", ID),
        Field("employee_id", "Employee Id", ID),
        Field("employee_name", "Employee"),
        Field("job_title", "Job Title"),
        Field("clock_in", "In Date", TIMESTAMP),
        Field("clock_out", "Out Date", TIMESTAMP),
        Field("auto_clock_out", "Auto Clock-out", BOOLEAN),
        Field("total_hours", "Total Hours", QUANTITY),
        Field("unpaid_break_time", "Unpaid Break Time", QUANTITY),
        Field("payable_hours", "Payable Hours", QUANTITY),
        Field("non_cash_tips", "Non Cash Tips", MONEY),
        Field("wage", "Wage", MONEY),
        Field("regular_hours", "Regular Hours", QUANTITY),
        Field("overtime_hours", "Overtime Hours", QUANTITY),
    ),
)

CASH = Layout(
    "cash_entries",
    "CashEntries.csv",
    (
        Field("cash_entry_id", "Entry Id", ID),
        Field("entry_ts", "Created Date", TIMESTAMP),
        Field("entry_type", "Action"),
        Field("amount", "Amount", MONEY),
        Field("drawer_name", "Cash Drawer"),
        Field("payout_reason", "Payout Reason"),
        Field("no_sale_reason", "No Sale Reason"),
        Field("note", "Comment"),
        Field("employee_name", "Employee"),
    ),
)

TICKETS = Layout(
    "kitchen_timings",
    "KitchenTimings.csv",
    (
        Field("kitchen_event_id", "ID", ID),
        Field("server_name", "Server"),
        Field("check_number", "Check #", INTEGER),
        Field("table_label", "Table"),
        Field("station_name", "Station"),
        Field("expediter_level", "Expediter Level", INTEGER),
        Field("fired_at", "Fired Date", TIMESTAMP),
        Field("bumped_at", "Fulfilled Date", TIMESTAMP),
        Field("fulfilled_by", "Fulfilled By"),
    ),
)

HOUSE_ACCOUNTS = Layout(
    "house_accounts",
    "HouseAccountExport.csv",
    (
        Field("account_guid", "House Account GUID"),
        Field("customer_number", "House Account Customer #"),
    ),
)

# Daily transactional exports. House accounts are excluded because they are reference data.
DAILY_LAYOUTS = (ORDERS, PAYMENTS, ITEMS, MODIFIERS, SHIFTS, CASH, TICKETS)
LAYOUTS = (*DAILY_LAYOUTS, HOUSE_ACCOUNTS)
