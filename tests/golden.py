"""Tiny hand-made marketplace tables whose results are worked out by hand.

Made up for the tests: five orders, four buyer rows, six reviews (one of an
unknown order), five points and five sellers.  They cover a delivery just
after midnight, an order with two reviews, an undelivered order, a buyer
with two addresses, a zip without located points and a seller without
points.
"""

import datetime as dt

from marketlens.schemas import RAW_DDL

T = dt.datetime


def _d(y, m, d, hh=0, mm=0):
    return T(y, m, d, hh, mm)


ORDERS = [
    ("o1", "c1", "delivered", _d(2017, 1, 1, 23, 59), None, _d(2017, 1, 2, 0, 1),
     _d(2017, 1, 10, 18), _d(2017, 1, 10)),
    ("o2", "c2", "delivered", _d(2017, 1, 5, 10), None, _d(2017, 1, 11, 9),
     _d(2017, 1, 21, 8), _d(2017, 1, 20)),
    ("o3", "c3", "delivered", _d(2017, 12, 31, 12), None, _d(2018, 1, 3, 12),
     _d(2018, 1, 8, 12), _d(2018, 1, 20)),
    ("o4", "c4", "shipped", _d(2018, 2, 1, 9), None, _d(2018, 2, 3, 9), None, _d(2018, 2, 20)),
    ("o5", "c9", "delivered", _d(2018, 3, 1, 9), None, None, _d(2018, 3, 5, 9), _d(2018, 3, 10)),
]

CUSTOMERS = [
    ("c1", "u1", 1001, "sp", "SP"),
    ("c2", "u1", 1001, "sp", "SP"),
    ("c3", "u2", 1001, "sp", "SP"),
    ("c4", "u1", 1002, "osasco", "SP"),
]

REVIEWS = [
    ("r1", "o1", 5, None, "Ótimo produto, ótimo preço!", _d(2017, 1, 11), None),
    ("r2", "o2", 1, None, "Não recebi o produto...", _d(2017, 1, 22), None),
    ("r3", "o2", 2, None, None, _d(2017, 2, 2), None),
    ("r4", "o4", 3, None, None, _d(2018, 2, 21), None),
    ("r5", "o5", 4, None, "nota 10 e 9", None, None),
    ("r6", "o9", 1, None, "produto ruim", _d(2017, 1, 15), None),
]

GEOLOCATION = [
    (1001, -23.0, -46.0, "são paulo", "SP"),
    (1001, -24.0, -47.0, "sao paulo", "SP"),
    (1002, -20.0, -43.0, "sao paulo", "SP"),
    (1002, -21.0, -44.0, "osasco", "SP"),
    (1003, None, None, "santos", "SP"),
]

SELLERS = [
    ("s1", 1001, "sao paulo", "SP"),
    ("s2", 1001, "sao paulo", "SP"),
    ("s3", 1002, "sao paulo", "SP"),
    ("s4", 1003, "santos", "SP"),
    ("s5", 9999, "nowhere", "SP"),
]

ROWS = {
    "market_orders": ORDERS,
    "order_customers": CUSTOMERS,
    "order_reviews": REVIEWS,
    "geolocation": GEOLOCATION,
    "sellers": SELLERS,
}


def raw(spark, table):
    return spark.createDataFrame(ROWS[table], RAW_DDL[table])


def write_tables(spark, folder):
    """Write the golden tables as ``<table>.parquet`` exports under ``folder``."""
    for table in ROWS:
        raw(spark, table).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
