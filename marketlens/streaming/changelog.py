"""An append-only log of what each micro-batch of a stream adds to an aggregate.

:func:`append_changes` sums up a micro-batch on its own and appends the sums,
tagged with the batch id, under ``<log>/changes`` partitioned by batch id;
:func:`totals` adds them up per key.  The stream itself therefore keeps no
state, however many keys it meets.  A micro-batch that is replayed after a
failure writes the same rows under the same batch id again, and reading
counts one of them, so the log is exactly-once without a transactional table
format.

The log grows with every batch.  :func:`compact` writes the totals as a
snapshot under ``<log>/snapshots``; reads then start from the newest snapshot
and scan only the change partitions written after it (partition pruning on
the batch id).  Nothing is deleted: superseded partitions can be removed by
the storage's own retention.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def _changes(log: str) -> str:
    return f"{log.rstrip('/')}/changes"


def _snapshots(log: str) -> str:
    return f"{log.rstrip('/')}/snapshots"


def append_changes(log: str, summarize: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending the summary of each micro-batch to ``log``.

    ``summarize`` returns one row per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode(
            "append"
        ).partitionBy(BATCH_COLUMN).parquet(_changes(log))

    return write


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    logged = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(logged).parquet(path)
    except AnalysisException as error:
        # Nothing has been written yet; anything else wrong with the log has to show.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], logged)


def _added_up(rows: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    values = [f for f in schema.fields if f.name not in keys]
    if not values:
        return rows.select(*keys).distinct()
    once = rows.groupBy(*keys, BATCH_COLUMN).agg(*(F.max(v.name).alias(v.name) for v in values))
    return once.groupBy(*keys).agg(*(F.sum(v.name).cast(v.dataType).alias(v.name) for v in values))


def _current_rows(spark: SparkSession, log: str, schema: StructType) -> tuple[DataFrame, int | None]:
    snapshots = _read(spark, _snapshots(log), schema)
    last = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    changes = _read(spark, _changes(log), schema)
    if last is None:
        return changes, None
    newest_snapshot = snapshots.where(F.col(BATCH_COLUMN) == last)
    return newest_snapshot.unionByName(changes.where(F.col(BATCH_COLUMN) > last)), last


def totals(spark: SparkSession, log: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Every key in ``log`` with the sums of its values (``schema`` without batch id).

    With no columns but ``keys``, each key that any batch had, once.  An empty
    or missing log gives no rows.
    """
    rows, _ = _current_rows(spark, log, schema)
    return _added_up(rows, keys, schema)


def compact(spark: SparkSession, log: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Write the totals of every key as a snapshot; return its batch id.

    The snapshot is tagged with the highest batch id it covers.  Nothing is
    written when the newest snapshot is already current, and a snapshot is
    only ever appended: a run that stopped midway left no committed files,
    and a repeated snapshot holds the same rows, of which reads count one.
    """
    rows, snapshot_batch = _current_rows(spark, log, schema)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None or last == snapshot_batch:
        return last
    current = _added_up(rows, keys, schema).withColumn(BATCH_COLUMN, F.lit(last).cast("long"))
    current.write.mode("append").partitionBy(BATCH_COLUMN).parquet(_snapshots(log))
    return last
