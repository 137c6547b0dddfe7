"""Named tables in the Spark catalog: save, ingest once, query.

Tables are catalog tables stored as Parquet in a database whose location
the caller chooses (shared storage on a cluster).  Every save writes a table of
its own, and the name is a view that then moves to it in one step, so readers
always find the earlier or the new table, whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import ascii_fold
from marketlens.operators.conform import conform_columns
from marketlens.schemas import CORE_TABLES, EXTRA_TABLES
from marketlens.sources.files import plain_path
from marketlens.sources.tables import read_raw


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(name: str, database: str | None = None) -> str:
    return f"{_quote(database)}.{_quote(name)}" if database else _quote(name)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, storing its tables under ``location``."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


# Join key each table is bucketed on when ingested.  Order-level tables
# share ``order_id`` so that joins and per-order aggregates between them need
# no shuffle; buyers are bucketed on their key.  Geolocation is not bucketed:
# one zip holds a large share of its points and would become one huge bucket.
BUCKET_KEYS = {
    "market_orders": "order_id",
    "order_reviews": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_customers": "customer_id",
}

#: Stored bytes of the largest table that one bucket should hold, and the fewest buckets.
BUCKET_BYTES = 1 << 30
LEAST_BUCKETS = 8


def buckets_for(tables: Iterable[DataFrame]) -> int:
    """Number of buckets for ``tables``, by the size of the largest one's files.

    It is a power of two, so that tables loaded at another size can still be
    joined bucket by bucket (``spark.sql.bucketing.coalesceBucketsInJoin.enabled``).
    One job lists the files of all tables.
    """
    files = [[plain_path(unquote(f)) for f in table.inputFiles()] for table in tables]
    if not any(files):
        return LEAST_BUCKETS
    listed = SparkSession.active().read.format("binaryFile").load(sum(files, [])).select("path", "length").collect()
    sizes = {plain_path(f.path): f.length for f in listed}
    largest = max(sum(sizes[f] for f in of_table) for of_table in files)
    return max(LEAST_BUCKETS, 1 << (max(largest - 1, 0) // BUCKET_BYTES).bit_length())


def save_table(df: DataFrame, name: str, database: str | None = None,
               bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Create or replace table ``name`` from ``df`` and return the table read back.

    With ``bucket_by`` and ``buckets`` the table is hash-bucketed (and
    sorted) on that column with Spark's shuffle hash, so later joins and
    aggregations on it between tables with the same bucket count skip the
    shuffle.  The rows are first repartitioned on the column into
    ``buckets`` partitions, so each bucket is written as one file.

    The rows are written as a new version of the table first.  ``name`` is a
    view of the latest complete version and moves on in one step: a failed
    write leaves it as it was, and there is no moment without it.  ``df`` may
    itself read the table it replaces.  Earlier versions stay in the database.
    """
    spark = df.sparkSession
    target = qualified(name, database)
    path = _fresh_location(spark, name, database)
    written = qualified(f"{name}_{path.rpartition('-')[2]}", database)
    if bucket_by and buckets:
        df = df.repartition(buckets, bucket_by)
    writer = df.write.format("parquet").option("path", path)
    if bucket_by and buckets:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(written)
    if table_exists(spark, name, database) and spark.catalog.getTable(target).tableType != "VIEW":
        spark.sql(f"DROP TABLE {target}")  # made by something else than this function
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {written}")
    return spark.table(target)


def _fresh_location(spark: SparkSession, name: str, database: str | None) -> str:
    import uuid

    db = database or spark.catalog.currentDatabase()
    base = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(qualified(name, database))


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Rename the zip column and, for geolocation, fold the city to ASCII."""
    df = conform_columns(df, table)
    if table == "geolocation":
        df = df.withColumn("geolocation_city", ascii_fold("geolocation_city"))
    return df


def ingest_tables(
    spark: SparkSession,
    source: str,
    database: str,
    extra: Iterable[str] = (),
    reader: Callable[[SparkSession, str, str], DataFrame] = read_raw,
    buckets: int | None = -1,
    parallel: int = 4,
) -> DataFrame:
    """Load the five core tables, plus any of ``extra``, into ``database`` once.

    Each missing table is read with its fixed schema by ``reader``
    (Parquet exports by default), conformed and written whole; a table
    already present is neither read nor rewritten, so a rerun after a stop
    loads only what is missing.  Returns ``table, n_rows`` for every table
    present afterwards.

    Tables are bucketed on their join key (see ``BUCKET_KEYS``) into
    ``buckets`` buckets; the default -1 chooses one count for all of them by
    the size of the largest (:func:`buckets_for`), and None writes plain
    tables.  Missing tables are loaded as concurrent Spark jobs, up to
    ``parallel`` at a time.
    """
    extra = list(extra)
    if unknown := [t for t in extra if t not in EXTRA_TABLES]:
        raise ValueError(f"no such extra tables: {unknown}; there are {list(EXTRA_TABLES)}")
    wanted = list(CORE_TABLES) + [t for t in EXTRA_TABLES if t in extra]

    def load(table: str) -> None:
        df = conform_raw(reader(spark, source, table), table)
        key = BUCKET_KEYS.get(table) if buckets else None
        save_table(df, table, database, bucket_by=key, buckets=buckets)

    missing = [t for t in wanted if not table_exists(spark, t, database)]
    if buckets == -1 and missing:
        buckets = buckets_for(reader(spark, source, t) for t in wanted if t in BUCKET_KEYS)
    run_concurrently([lambda t=t: load(t) for t in missing], parallel)
    present = [t for t in CORE_TABLES + EXTRA_TABLES if table_exists(spark, t, database)]
    counts = [
        spark.table(qualified(t, database)).groupBy().count()
        .select(F.lit(t).alias("table"), F.col("count").cast("long").alias("n_rows"))
        for t in present
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_concurrently(tasks: list[Callable[[], object]], parallel: int = 4) -> None:
    """Run independent Spark actions from up to ``parallel`` driver threads.

    Spark schedules jobs submitted from several threads of one session side
    by side, so small writes overlap instead of queueing.  The first error
    is raised once all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if parallel <= 1 or len(tasks) <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(task) for task in tasks]
    for future in futures:
        future.result()


def run_sql(spark: SparkSession, query: str, whole_table: bool = False) -> DataFrame:
    """Run ``query`` over the loaded tables, or scan table ``query`` whole."""
    return spark.table(query) if whole_table else spark.sql(query)


def register_views(spark: SparkSession, root: str, tables: Iterable[str] = CORE_TABLES) -> None:
    """Expose raw Parquet exports as temporary views named after their tables."""
    for t in tables:
        conform_raw(read_raw(spark, root, t), t).createOrReplaceTempView(t)
