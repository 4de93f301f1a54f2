"""Guest program source tables: restaurants, guest profiles, orders and campaign messages.

These tables are already typed and share no join keys with the point-of-sale exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RESTAURANTS_SCHEMA = "restaurant_id bigint, restaurant_name string, address string"
PROFILES_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "loyalty_status string, loyalty_points int, member_number string, restaurant_id bigint"
)
GUEST_ORDERS_SCHEMA = (
    "guest_order_id bigint, customer_id bigint, restaurant_id bigint, order_date date, "
    "order_type string, amount decimal(12,2), tip decimal(12,2), tip_percent int, "
    "server_name string, item_names array<string>"
)
MESSAGES_SCHEMA = (
    "message_id bigint, customer_id bigint, campaign string, channel string, sent_date date, "
    "status string"
)


@dataclass(frozen=True)
class GuestProgram:
    """Reader for the guest program's four Parquet tables, optionally filtered to one guest."""

    spark: SparkSession
    path: str
    customer_id: int | None = None

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def _of_guests(self, table: str, schema: str) -> DataFrame:
        df = self._read(table, schema)
        customer_id = self.customer_id
        return df if customer_id is None else df.filter(df.customer_id == customer_id)

    @property
    def restaurants(self) -> DataFrame:
        """One row per restaurant."""
        return self._read("restaurants", RESTAURANTS_SCHEMA)

    @property
    def profiles(self) -> DataFrame:
        """One row per guest; `restaurant_id` is their home restaurant."""
        return self._of_guests("guest_profiles", PROFILES_SCHEMA)

    @property
    def orders(self) -> DataFrame:
        """The guest order feed. May contain exact duplicates."""
        return self._of_guests("guest_orders", GUEST_ORDERS_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """The marketing message feed. May contain exact duplicates."""
        return self._of_guests("campaign_messages", MESSAGES_SCHEMA)
