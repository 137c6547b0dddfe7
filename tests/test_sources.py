"""CSV and ZIP readers, strict typing, and catalog tables."""

import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from marketlens.schemas import RAW_DDL
from marketlens.sources import catalog
from marketlens.sources.csv import read_csv
from marketlens.sources.zipped import read_zipped_csv
from tests import golden

# Made up for the test: review rows with quotes, CR/LF, blanks, an empty
# message, a NULL marker and a repeated row.
REVIEW_CSV = (
    ',review_id,order_id,review_score,review_comment_title,review_comment_message,'
    'review_creation_date,review_answer_timestamp\n'
    '0,r1,o1,5,,"Muito ""bom""\r\nchegou   ",2018-01-02 00:00:00,2018-01-03 10:11:12\n'
    '1,r2,o2,1,NA,"",2018-01-02 00:00:00,\n'
    '2,r3,o3,3,N/A,NULL,,\n'
    '3,r1,o1,5,,"Muito ""bom""\r\nchegou   ",2018-01-02 00:00:00,2018-01-03 10:11:12\n'
)


def test_read_csv_binds_by_name_and_keeps_text(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(REVIEW_CSV)
    df = read_csv(spark, path, "order_reviews")
    assert df.schema.simpleString() == (
        "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}"
                             for f in spark.createDataFrame([], RAW_DDL["order_reviews"]).schema)
        + ">")
    rows = Counter(tuple(r) for r in df.collect())
    ts = dt.datetime
    assert rows == Counter({
        ("r1", "o1", 5, None, 'Muito "bom"\r\nchegou   ', ts(2018, 1, 2), ts(2018, 1, 3, 10, 11, 12)): 2,
        ("r2", "o2", 1, None, "", ts(2018, 1, 2), None): 1,
        ("r3", "o3", 3, None, None, None, None): 1,
    })


def test_read_csv_fails_on_unparseable_values(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n0,r1,o1,five,,,,\n")
    with pytest.raises(Exception, match="does not parse"):
        read_csv(spark, path, "order_reviews").collect()


def test_read_csv_round_trip_of_spark_written_export(spark, scratch):
    reviews = golden.raw(spark, "order_reviews")
    folder = os.path.join(scratch, "export")
    from pyspark.sql import functions as F
    (reviews.select(F.monotonically_increasing_id().alias(""), "*").write
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))
    got = Counter(tuple(r) for r in read_csv(spark, folder, "order_reviews").collect())
    assert got == Counter(tuple(r) for r in reviews.collect())


def _write_archive(path, members):
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)


def test_read_zipped_csv_reads_every_member(spark, scratch):
    header = ",geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    _write_archive(os.path.join(scratch, "a.zip"), {
        "part1.csv": header + "0,01037,-23.54562128115268,-46.63929204800168,são paulo,SP\n"
                              "1,01037,-23.54562128115268,-46.63929204800168,são paulo,SP\n",
        "notes.txt": "not a table",
    })
    _write_archive(os.path.join(scratch, "b.zip"), {
        "part2.csv": header + "0,99990,,,,RS\n",
    })
    got = Counter(tuple(r) for r in read_zipped_csv(spark, scratch, "geolocation").collect())
    assert got == Counter({
        (1037, -23.54562128115268, -46.63929204800168, "são paulo", "SP"): 2,
        (99990, None, None, None, "RS"): 1,
    })


def test_save_table_replaces_whole(spark, scratch):
    catalog.ensure_database(spark, "save_test", os.path.join(scratch, "db"))
    orders = golden.raw(spark, "market_orders")
    catalog.save_table(orders, "orders_copy", "save_test")
    again = catalog.save_table(orders.limit(2), "orders_copy", "save_test")
    assert again.count() == 2
    third = catalog.save_table(orders, "orders_copy", "save_test")
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, orders.collect()))


def test_ingest_loads_once_and_skips_present_tables(spark, scratch):
    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    catalog.ensure_database(spark, "ingest_test", os.path.join(scratch, "db"))
    report = dict(tuple(r) for r in catalog.ingest_tables(spark, source, "ingest_test").collect())
    assert report == {"market_orders": 5, "order_customers": 4, "order_reviews": 6,
                      "sellers": 5, "geolocation": 5}
    geo = spark.table("ingest_test.geolocation")
    assert "zip_code_prefix_id" in geo.columns
    assert {r.geolocation_city for r in geo.collect()} == {"sao paulo", "osasco", "santos"}
    # A present table is not read again: a second run works without the exports.
    report2 = dict(tuple(r) for r in catalog.ingest_tables(
        spark, os.path.join(scratch, "missing"), "ingest_test").collect())
    assert report2 == report


def test_ingest_rerun_loads_only_missing_tables(spark, scratch):
    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    catalog.ensure_database(spark, "ingest_partial", os.path.join(scratch, "db"))
    catalog.save_table(golden.raw(spark, "sellers").withColumnRenamed(
        "seller_zip_code_prefix", "zip_code_prefix_id"), "sellers", "ingest_partial")
    os.rename(os.path.join(source, "sellers.parquet"), os.path.join(source, "moved.parquet"))
    report = dict(tuple(r) for r in catalog.ingest_tables(spark, source, "ingest_partial").collect())
    assert report["sellers"] == 5 and report["market_orders"] == 5


def test_run_sql_and_whole_table(spark, scratch):
    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    catalog.register_views(spark, source)
    assert catalog.run_sql(spark, "market_orders", whole_table=True).count() == 5
    n = catalog.run_sql(spark, "SELECT count(*) FROM order_reviews WHERE review_score > 2").first()[0]
    assert n == 3
    with pytest.raises(AnalysisException):
        catalog.run_sql(spark, "no_such_table", whole_table=True)


def test_ingest_replaces_a_partial_copy(spark, scratch):
    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    location = os.path.join(scratch, "db")
    catalog.ensure_database(spark, "ingest_crashed", location)
    # Files of a load that stopped mid-write, with no table over them.
    os.makedirs(os.path.join(location, "sellers", "_temporary", "0"))
    with open(os.path.join(location, "sellers", "part-00000.parquet"), "w") as fh:
        fh.write("not parquet")
    report = dict(tuple(r) for r in catalog.ingest_tables(spark, source, "ingest_crashed").collect())
    assert report["sellers"] == 5
    assert spark.table("ingest_crashed.sellers").count() == 5


def test_ingested_order_tables_join_without_shuffle(spark, scratch):
    from marketlens.operators.delivery import delivery_scorecard

    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    catalog.ensure_database(spark, "ingest_bucketed", os.path.join(scratch, "db"))
    catalog.ingest_tables(spark, source, "ingest_bucketed", buckets=4).collect()
    t = {n: spark.table(f"ingest_bucketed.{n}")
         for n in ("market_orders", "order_customers", "order_reviews")}
    # Tiny tables would be broadcast; rule that out to see the bucketed join.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        card = delivery_scorecard(t["market_orders"], t["order_customers"], t["order_reviews"])
        rows = [tuple(r) for r in card.collect()]
        plan = card._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows == [(2, 3, 40.0, 1.5, 4.5, 6.0, 2.0, -66.67, 200.0)]
    assert "SortMergeJoin" in plan
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert exchanges and all("SinglePartition" in line for line in exchanges)


def test_ingest_from_csv_and_zip_exports(spark, scratch):
    from marketlens.sources.csv import csv_exports

    exports = os.path.join(scratch, "csv")
    for table in ("market_orders", "order_customers", "order_reviews", "sellers"):
        from pyspark.sql import functions as F
        (golden.raw(spark, table).select(F.monotonically_increasing_id().alias(""), "*")
         .coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .csv(os.path.join(exports, f"{table}_dataset")))
    header = ",geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    lines = "".join(f"{i},{z:05d},{'' if la is None else la},{'' if lo is None else lo},{c},{s}\n"
                    for i, (z, la, lo, c, s) in enumerate(golden.GEOLOCATION))
    os.makedirs(os.path.join(exports, "geo"))
    _write_archive(os.path.join(exports, "geo", "geolocation.zip"), {"geolocation.csv": header + lines})
    catalog.ensure_database(spark, "ingest_csv", os.path.join(scratch, "db"))
    reader = csv_exports("{table}_dataset", zipped={"geolocation": "geo"})
    report = dict(tuple(r) for r in catalog.ingest_tables(
        spark, exports, "ingest_csv", reader=reader).collect())
    assert report == {"market_orders": 5, "order_customers": 4, "order_reviews": 6,
                      "sellers": 5, "geolocation": 5}
    loaded = Counter(tuple(r) for r in spark.table("ingest_csv.order_reviews").collect())
    assert loaded == Counter(tuple(r) for r in golden.raw(spark, "order_reviews").collect())
    cities = {r.geolocation_city for r in spark.table("ingest_csv.geolocation").collect()}
    assert cities == {"sao paulo", "osasco", "santos"}


def test_from_catalog_gives_the_ingested_tables(spark, scratch):
    from marketlens.operators.delivery import delivery_scorecard
    from marketlens.plans.inputs import from_catalog

    source = golden.write_tables(spark, os.path.join(scratch, "exports"))
    catalog.ensure_database(spark, "from_catalog_test", os.path.join(scratch, "db"))
    catalog.ingest_tables(spark, source, "from_catalog_test").collect()
    t = from_catalog(spark, "from_catalog_test")
    assert set(t) == {"market_orders", "order_customers", "order_reviews", "sellers", "geolocation"}
    card = delivery_scorecard(t["market_orders"], t["order_customers"], t["order_reviews"])
    assert [tuple(r) for r in card.collect()] == [(2, 3, 40.0, 1.5, 4.5, 6.0, 2.0, -66.67, 200.0)]
