"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *_table(**columns)])


ROSTER = _table(
    period=StringType(),
    invoice_no=StringType(),
    billing_no=StringType(),
    store_id=LongType(),
    data_channel=StringType(),
    url_id=StringType(),
    payment_date=StringType(),
    note=StringType(),
    expire_date=StringType(),
    activated_date=StringType(),
    product_count=LongType(),
    onboard_date=StringType(),
)

# Maps each roster column to its header in the support team's spreadsheet.
ROSTER_HEADERS = {
    "period": "Periode",
    "invoice_no": "No Invoice",
    "billing_no": "No Billing",
    "store_id": "store_id",
    "data_channel": "Data Channel",
    "url_id": "url_id",
    "payment_date": "Payment Date",
    "note": "Note",
    "expire_date": "Expire Date",
    "activated_date": "Activated Date",
    "product_count": "Number of Product",
    "onboard_date": "On Board Date",
}

ROSTER_NUMERIC_COLUMNS = [
    field.name for field in ROSTER if field.dataType == LongType()
]

SALES = _table(
    recap_id=LongType(),
    store_id=LongType(),
    trx_date=DateType(),
    is_paid=IntegerType(),
    trx_count=LongType(),
    loaded_at=TimestampNTZType(),
)

STORES = _table(store_id=LongType(), url_id=StringType(), parent_store_id=LongType())

PAYMENTS = _table(
    invoice_no=StringType(),
    billing_no=StringType(),
    store_id=LongType(),
    data_channel=StringType(),
    paid_on=DateType(),
    note=StringType(),
    expire_date=DateType(),
    activated_date=DateType(),
    product_count=LongType(),
    onboard_date=StringType(),
)

ROSTER_SHEETS = _table(
    sheet_id=LongType(), row_no=IntegerType(), cells=ArrayType(StringType())
)

ROSTER_EDITS = _table(
    edit_id=LongType(),
    url_id=StringType(),
    store_id=LongType(),
    payment_date=StringType(),
    product_count=LongType(),
    onboard_date=StringType(),
    edited_at=TimestampNTZType(),
)

SALES_CHANGES = _table(
    change_id=LongType(),
    recap_id=LongType(),
    op=StringType(),
    store_id=LongType(),
    trx_date=DateType(),
    is_paid=IntegerType(),
    trx_count=LongType(),
    changed_at=TimestampNTZType(),
)

ONBOARDING_TRIAL = _table(store_id=LongType(), arm=StringType(), trx_count=LongType())

BY_TABLE = {
    "roster": ROSTER,
    "sales_daily": SALES,
    "stores": STORES,
    "payments": PAYMENTS,
    "roster_sheets": ROSTER_SHEETS,
    "roster_edits": ROSTER_EDITS,
    "sales_changes": SALES_CHANGES,
    "onboarding_trial": ONBOARDING_TRIAL,
}

# Input columns required to build the three published tables.
REPORT_COLUMNS = {
    "roster": ["store_id", "url_id", "payment_date", "product_count", "onboard_date"],
    "sales_daily": ["store_id", "trx_date", "is_paid", "trx_count"],
    "stores": ["store_id", "url_id"],
}
