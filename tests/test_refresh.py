"""Only changed tables are written anew, and a name always leads to a whole table."""

import os

import pytest

from marketlens.sources import catalog
from marketlens.sources.refresh import fingerprint, refresh_changed_tables


def _tables(spark, changed: bool):
    same = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "id int, text string")
    other = [(1, "a"), (1, "a"), (3, None)] + [(4, "new"), (1, "a")] * changed
    return {"same": same.repartition(2), "other": spark.createDataFrame(other[changed:], "id int, text string")}


def test_refresh_writes_changed_tables_only(spark, scratch):
    catalog.ensure_database(spark, "refreshed", scratch)
    first = refresh_changed_tables(spark, _tables(spark, False), "refreshed").collect()
    assert [tuple(r) for r in first] == [("same", 0, 3, 3, 0, True), ("other", 0, 3, 3, 0, True)]
    files = {n: spark.table(f"refreshed.{n}").inputFiles() for n in ("same", "other")}
    second = refresh_changed_tables(spark, _tables(spark, True), "refreshed").collect()
    assert [tuple(r) for r in second] == [("same", 3, 3, 0, 0, False), ("other", 3, 4, 1, 0, True)]
    assert spark.table("refreshed.same").inputFiles() == files["same"]
    assert spark.table("refreshed.other").inputFiles() != files["other"]
    third = refresh_changed_tables(spark, _tables(spark, True), "refreshed").collect()
    assert [r.rewritten for r in third] == [False, False]


@pytest.mark.parametrize("rows", [[(None, "a")], [("a", None)], [("a", "a")], [(None, "a"), (None, "a")], []])
def test_fingerprints_tell_tables_apart(spark, rows):
    schema = "x string, y string"
    others = [[(None, "a")], [("a", None)], [("a", "a")], [(None, "a"), (None, "a")], []]
    own = fingerprint(spark.createDataFrame(rows, schema))
    assert [fingerprint(spark.createDataFrame(o, schema)) == own for o in others] == [o == rows for o in others]


def test_readers_find_a_whole_table_during_a_save(spark, scratch, monkeypatch):
    """Every statement of a save is followed by a read, which finds the earlier or the new rows."""
    catalog.ensure_database(spark, "whole", os.path.join(scratch, "db"))
    catalog.save_table(spark.range(5), "numbers", "whole")
    seen, run = [], spark.sql

    def run_and_read(*args, **kwargs):
        result = run(*args, **kwargs)
        seen.append(spark.table("whole.numbers").count())
        return result

    monkeypatch.setattr(spark, "sql", run_and_read)
    catalog.save_table(spark.range(9), "numbers", "whole")
    assert seen and set(seen) <= {5, 9} and seen[-1] == 9
