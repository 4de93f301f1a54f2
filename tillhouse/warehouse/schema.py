"""Warehouse table definitions: primary keys, required columns, defaults and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from tillhouse.functions.rules import STORE_DAY_KEY

NAMESPACES = ("staging", "core", "meta")

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
QUANTITY = "decimal(10,2)"
TIMESTAMP_NTZ = "timestamp_ntz"

# Load and lineage metadata columns, which contain no business data.
AUDIT_COLUMNS = (
    "created_at",
    "last_loaded_at",
    "load_run",
    "source_location_id",
    "source_date",
)


@dataclass(frozen=True)
class Column:
    """A column definition. `default` is a SQL expression; `parent` is a foreign key's target table."""

    name: str
    data_type: str = "string"
    required: bool = False
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first `key_size` columns form the primary key.

    `dated_by` is the date column used to partition the table into periods. A table without one may
    be hash-partitioned by key into `buckets` instead. `position` lists the columns that define load
    order, and `searched_by` lists any non-key lookup columns.
    """

    name: str
    columns: tuple[Column, ...] = field(repr=False, compare=False)
    namespace: str = "core"
    key_size: int = 1
    dated_by: str | None = None
    buckets: int | None = None
    position: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()

    @property
    def indexed(self) -> list[str]:
        """The ID columns that need an index because their values do not determine the partition."""
        needs_index = self.dated_by is not None and self.dated_by not in self.keys
        return [self.key, *self.searched_by] if needs_index else []

    @property
    def keys(self) -> list[str]:
        """The names of the primary key columns."""
        return self.names[: self.key_size]

    @property
    def key(self) -> str:
        """The name of the first, and usually only, primary key column."""
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        """The names of all columns."""
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [
            *self.keys,
            *(column.name for column in self.columns if column.required),
        ]

    @property
    def foreign_keys(self) -> list[Column]:
        """The columns that reference another table's primary key."""
        return [column for column in self.columns if column.parent]

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)


def _timestamp_column(name: str) -> Column:
    return Column(name, "timestamp", required=True, default="current_timestamp()")


LOAD_RUN_COLUMN = Column("load_run", "int")


def _build_dimension_table(name: str, *columns: Column) -> Table:
    lineage_columns = (Column("source_location_id"), Column("source_date", "date"))
    return Table(
        name,
        (*columns, _timestamp_column("created_at"), *lineage_columns, LOAD_RUN_COLUMN),
        position=("source_location_id", "source_date"),
    )


def _build_fact_table(
    name: str, *columns: Column, dated_by: str | None = "business_date"
) -> Table:
    columns = (*columns, Column("business_date", "date"), LOAD_RUN_COLUMN)
    return Table(name, columns, dated_by=dated_by, position=STORE_DAY_KEY)


DIM_LOCATION = _build_dimension_table(
    "dim_location",
    Column("location_id"),
    Column("location_name", required=True),
    Column("timezone"),
)

DIM_EMPLOYEE = _build_dimension_table(
    "dim_employee",
    Column("employee_id"),
    Column("display_name", required=True),
    Column("role"),
    Column("active", "boolean", default="true"),
)

DIM_REVENUE_CENTER = _build_dimension_table(
    "dim_revenue_center",
    Column("center_id"),
    Column("center_name", required=True),
    Column("dining_area"),
    Column("service_period"),
)

DIM_MENU_ITEM = _build_dimension_table(
    "dim_menu_item",
    Column("menu_item_id"),
    Column("sku"),
    Column("plu"),
    Column("menu_item_name", required=True),
    Column("menu_group"),
    Column("menu_subgroup"),
    Column("menu_name"),
    Column("sales_category"),
    Column("is_active", "boolean", default="true"),
    Column("effective_from", "date"),
    Column("effective_to", "date"),
)

DIM_MODIFIER = _build_dimension_table(
    "dim_modifier",
    Column("modifier_id"),
    Column("option_group_id"),
    Column("option_group_name"),
    Column("modifier_name", required=True),
    Column("sales_category"),
)

FACT_ORDER = _build_fact_table(
    "fact_order",
    Column("order_id", "bigint"),
    Column("location_id", parent="dim_location"),
    Column("revenue_center_id", parent="dim_revenue_center"),
    Column("opened_at", TIMESTAMP_NTZ),
    Column("paid_at", TIMESTAMP_NTZ),
    Column("closed_at", TIMESTAMP_NTZ),
    Column("guest_count", "int"),
    Column("check_count", "int"),
    Column("dining_area"),
    Column("dining_option"),
    Column("order_source"),
    Column("service_period"),
    Column("tab_name"),
    Column("discount_amount", MONEY),
    Column("amount", MONEY),
    Column("tax", MONEY),
    Column("tip", MONEY),
    Column("gratuity", MONEY),
    Column("total", MONEY),
    Column("voided", "boolean"),
    Column("duration_seconds", "int"),
    _timestamp_column("last_loaded_at"),
)

FACT_CHECK = _build_fact_table(
    "fact_check",
    Column("check_id", "bigint"),
    Column("order_id", "bigint", parent="fact_order"),
    Column("check_number", "int"),
    Column("tab_name"),
    Column("status"),
    Column("dining_option"),
    Column("server_id", parent="dim_employee"),
    Column("paid_at", TIMESTAMP_NTZ),
    Column("closed_at", TIMESTAMP_NTZ),
    Column("amount", MONEY_SUM),
    Column("tax", MONEY_SUM),
    Column("tip", MONEY_SUM),
    Column("gratuity", MONEY_SUM),
    Column("guest_count", "int"),
    Column("location_id"),
)

FACT_PAYMENT = _build_fact_table(
    "fact_payment",
    Column("payment_id", "bigint"),
    Column("check_id", "bigint", parent="fact_check"),
    Column("payment_type"),
    Column("card_type"),
    Column("house_account_number"),
    Column("amount", MONEY),
    Column("tip", MONEY),
    Column("gratuity", MONEY),
    Column("total", MONEY),
    Column("swiped_amount", MONEY),
    Column("keyed_amount", MONEY),
    Column("refunded", "boolean", default="false"),
    Column("refunded_at", TIMESTAMP_NTZ),
    Column("refund_amount", MONEY),
    Column("refund_tip_amount", MONEY),
    Column("void_user"),
    Column("void_approver"),
    Column("status"),
    Column("source"),
    Column("email"),
    Column("phone"),
    Column("card_last4"),
    Column("gift_card_last4"),
    Column("gift_card_first5"),
    Column("location_id"),
)

FACT_ORDER_ITEM = _build_fact_table(
    "fact_order_item",
    Column("item_selection_id", "bigint"),
    Column("order_id", "bigint", parent="fact_order"),
    Column("check_id", "bigint", parent="fact_check"),
    Column("menu_item_id", parent="dim_menu_item"),
    Column("menu_item_name"),
    Column("sales_category"),
    Column("gross_price", MONEY),
    Column("discount", MONEY),
    Column("net_price", MONEY),
    Column("qty", QUANTITY),
    Column("tax", MONEY),
    Column("voided", "boolean", default="false"),
    Column("deferred", "boolean"),
    Column("tax_exempt", "boolean"),
    Column("tax_mode"),
    Column("dining_option_tax"),
    Column("location_id"),
)

# Not partitioned by date: this fact is keyed by the stores' catalog IDs, so it is as small as a
# dimension and its rows' dates change with every load.
FACT_ORDER_ITEM_MODIFIER = _build_fact_table(
    "fact_order_item_modifier",
    Column("modifier_selection_id", "bigint"),
    Column("item_selection_id", "bigint", parent="fact_order_item"),
    Column("modifier_id", parent="dim_modifier"),
    Column("modifier_name"),
    Column("option_group_name"),
    Column("price_delta", MONEY),
    Column("qty", QUANTITY),
    Column("voided", "boolean", default="false"),
    Column("location_id"),
    dated_by=None,
)

FACT_KITCHEN_TIMING = _build_fact_table(
    "fact_kitchen_timing",
    Column("kitchen_event_id", "bigint"),
    Column("order_id", "bigint", parent="fact_order"),
    Column("item_selection_id", "bigint", parent="fact_order_item"),
    Column("station_name"),
    Column("fired_at", TIMESTAMP_NTZ),
    Column("bumped_at", TIMESTAMP_NTZ),
    Column("duration_seconds", "int"),
    Column("location_id"),
)

FACT_HOUSE_ACCOUNT_TXN = _build_fact_table(
    "fact_house_account_txn",
    Column("txn_id", "bigint"),
    Column("account_number", required=True),
    Column("payment_id", "bigint", parent="fact_payment"),
    Column("amount", MONEY_SUM),
    Column("balance_after", MONEY_SUM),
    _timestamp_column("created_at"),
    Column("location_id"),
)

FACT_CASH_DRAWER = _build_fact_table(
    "fact_cash_drawer",
    Column("cash_entry_id", "bigint"),
    Column("location_id", parent="dim_location"),
    Column("drawer_name"),
    Column("entry_type"),
    Column("entry_ts", TIMESTAMP_NTZ),
    Column("amount", MONEY),
    Column("note"),
)

FACT_TIME_ENTRY = _build_fact_table(
    "fact_time_entry",
    Column("time_entry_id", "bigint"),
    Column("employee_id", parent="dim_employee"),
    Column("payroll_category"),
    Column("clock_in", TIMESTAMP_NTZ),
    Column("clock_out", TIMESTAMP_NTZ),
    Column("hours_worked", QUANTITY),
    Column("location_id", parent="dim_location"),
)

RUN_LOG = Table(
    "etl_run_log",
    (
        Column("run_id", "bigint"),
        Column("location_id", required=True),
        Column("business_date", "date", required=True),
        Column("source_folder", required=True),
        Column("status", required=True),
        Column("row_counts"),
        _timestamp_column("started_at"),
        Column("finished_at", "timestamp"),
        LOAD_RUN_COLUMN,
    ),
    namespace="meta",
)

# Tables populated by a load, in foreign key dependency order (parents first).
LOADED_TABLES = (
    DIM_LOCATION,
    DIM_REVENUE_CENTER,
    DIM_MENU_ITEM,
    DIM_MODIFIER,
    DIM_EMPLOYEE,
    FACT_ORDER,
    FACT_CHECK,
    FACT_PAYMENT,
    FACT_ORDER_ITEM,
    FACT_ORDER_ITEM_MODIFIER,
    FACT_CASH_DRAWER,
    FACT_TIME_ENTRY,
)
TABLES = (*LOADED_TABLES, FACT_KITCHEN_TIMING, FACT_HOUSE_ACCOUNT_TXN, RUN_LOG)
