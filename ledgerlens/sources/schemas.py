"""Fixed schemas of the bank tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


DISTRICT = _schema(
    ("code", IntegerType()), ("name", StringType()), ("region", StringType()),
    ("inhabitants", IntegerType()), ("towns_lt_499", IntegerType()),
    ("towns_500_1999", IntegerType()), ("towns_2000_9999", IntegerType()),
    ("towns_gt_10000", IntegerType()), ("cities", IntegerType()),
    ("urban_ratio", DoubleType()), ("avg_salary", IntegerType()),
    ("unemployment_95", DoubleType()), ("unemployment_96", DoubleType()),
    ("entrepreneurs_per_1000", IntegerType()), ("crimes_95", IntegerType()),
    ("crimes_96", IntegerType()),
)
ACCOUNT = _schema(("account_id", LongType()), ("district_id", IntegerType()),
                  ("frequency", StringType()), ("date", IntegerType()))
CLIENT = _schema(("client_id", LongType()), ("gender", StringType()),
                 ("birth_date", DateType()), ("district_id", IntegerType()))
DISP = _schema(("disp_id", LongType()), ("client_id", LongType()),
               ("account_id", LongType()), ("type", StringType()))
CARD = _schema(("card_id", LongType()), ("disp_id", LongType()),
               ("type", StringType()), ("issued", IntegerType()))
LOAN = _schema(("loan_id", LongType()), ("account_id", LongType()), ("date", IntegerType()),
               ("amount", LongType()), ("duration", IntegerType()),
               ("payments", LongType()), ("status", IntegerType()))
TRANS = _schema(("trans_id", LongType()), ("account_id", LongType()), ("date", IntegerType()),
                ("type", StringType()), ("operation", StringType()),
                ("amount", DoubleType()), ("balance", DoubleType()),
                ("k_symbol", StringType()), ("bank", StringType()),
                ("account", LongType()))

SCHEMAS: dict[str, StructType] = {
    "district": DISTRICT, "account": ACCOUNT, "client": CLIENT, "disp": DISP,
    "card": CARD, "loan": LOAN, "trans": TRANS,
}
BANK_TABLES = tuple(SCHEMAS)
SCHEMAS["running_loan"] = LOAN  # a second loan book, not part of the bank's extracts
