"""Month-end close reports per store, built from warehouse line items and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.measures import as_money, sum_money
from tillhouse.functions.rules import IS_NOT_VOIDED, IS_REFUNDED, IS_SUCCESSFUL_PAYMENT
from tillhouse.operators.grouping import aggregate, union_all

STORE_MONTH = ("location_id", "month_start")

_BY_MONTH = ("location_id", "trunc(business_date, 'month') AS month_start")

# Measure name -> (expression to sum, filter condition).
_SALES_MEASURES = {
    "gross_sales": ("gross_price", IS_NOT_VOIDED),
    "discounts": ("discount", IS_NOT_VOIDED),
    "net_sales": ("net_price", IS_NOT_VOIDED),
    "tax": ("tax", IS_NOT_VOIDED),
    "exempt_sales": ("net_price", f"{IS_NOT_VOIDED} AND tax_exempt"),
    "deferred_sales": ("net_price", f"{IS_NOT_VOIDED} AND deferred"),
    "voided_sales": ("net_price", "voided"),
}
_PAYMENT_MEASURES = {
    "takings": ("total", IS_SUCCESSFUL_PAYMENT),
    "tips": ("tip", IS_SUCCESSFUL_PAYMENT),
    "gratuities": ("gratuity", IS_SUCCESSFUL_PAYMENT),
    "refunds": (
        "refund_amount + coalesce(refund_tip_amount, 0)",
        f"{IS_SUCCESSFUL_PAYMENT} AND {IS_REFUNDED}",
    ),
    "voided_takings": ("total", "status = 'VOIDED'"),
}


def _build_conditional_sums(measures: dict[str, tuple[str, str]]) -> dict[str, str]:
    return {
        name: sum_money(f"IF({condition}, {amount}, NULL)")
        for name, (amount, condition) in measures.items()
    }


def sales_by_category(items: DataFrame) -> DataFrame:
    """Sum sales, discounts, tax and voids by store, month and category, keeping null categories."""
    return aggregate(
        items,
        [*_BY_MONTH, "sales_category"],
        **_build_conditional_sums(_SALES_MEASURES),
    )


def monthly_totals(category_sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Roll up category sales by store and month, adding payment, tip, refund and void totals."""
    monthly = aggregate(
        union_all(
            [
                category_sales,
                aggregate(
                    payments, _BY_MONTH, **_build_conditional_sums(_PAYMENT_MEASURES)
                ),
            ]
        ),
        STORE_MONTH,
        **{name: sum_money(name) for name in (*_SALES_MEASURES, *_PAYMENT_MEASURES)},
    )
    net_takings = f"{as_money('takings - refunds')} AS net_takings"
    return monthly.selectExpr(
        "* EXCEPT (voided_takings)", net_takings, "voided_takings"
    )
