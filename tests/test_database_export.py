"""Keyed export to an embedded SQLite file: upsert semantics, replay, and retried transient errors."""

from __future__ import annotations

import sqlite3
import sys

from pyspark import cloudpickle

from furrow.sinks import database

# the connection factories below run on executors; ship this module's classes by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyConnection:
    """A made-up failing connection: the first statement batch raises a lock error, later ones pass."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=30)
        self.failed = False

    def cursor(self):
        outer = self

        class Cursor:
            def executemany(self, sql, rows):
                if not outer.failed:
                    outer.failed = True
                    raise sqlite3.OperationalError("database is locked")
                return outer.conn.executemany(sql, rows)
        return Cursor()

    def commit(self):
        self.conn.commit()

    def rollback(self):
        self.conn.rollback()

    def close(self):
        self.conn.close()


class Flaky:
    def __init__(self, path):
        self.path = path

    def __call__(self):
        return FlakyConnection(self.path)


def test_export_upsert_replay_and_retries(spark, tmp_path):
    path = str(tmp_path / "export.sqlite")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE t (k1 TEXT NOT NULL, k2 TEXT, v TEXT, UNIQUE (k1, k2))")
        conn.execute("INSERT INTO t VALUES ('a', 'x', 'stored')")
    df = spark.createDataFrame([("a", "x", "new"), ("b", "y", "one"), ("c", "z", None)], "k1 string, k2 string, v string")
    for _ in range(2):
        out = database.export_upsert(df, Flaky(path), "t", ["k1", "k2"], parallelism=2, batch_size=2,
                                     base_delay=0.01).collect()
        assert all(r["status"] == "ok" for r in out)
        assert sum(r["rows"] for r in out) == 3
        assert max(r["attempts"] for r in out) == 2
    with sqlite3.connect(path) as conn:
        rows = sorted(conn.execute("SELECT k1, k2, v FROM t").fetchall())
    assert rows == [("a", "x", "new"), ("b", "y", "one"), ("c", "z", None)]


def test_permanent_errors_are_reported_not_retried(spark, tmp_path):
    path = str(tmp_path / "none.sqlite")
    sqlite3.connect(path).close()
    df = spark.createDataFrame([("a", "x", "v")], "k1 string, k2 string, v string")
    out = database.export_upsert(df, Flaky(path), "missing_table", ["k1", "k2"], parallelism=1,
                                 base_delay=0.01).collect()
    assert [r["status"] for r in out] == ["failed"] and "no such table" in out[0]["error"]


def test_null_keys_are_replaced_and_integers_stay(spark, tmp_path):
    path = str(tmp_path / "nulls.sqlite")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE t (k1 TEXT, k2 INTEGER, v, UNIQUE (k1, k2))")
        conn.execute("INSERT INTO t VALUES ('a', 7, 'stored'), (NULL, 7, 'stored')")
    df = spark.createDataFrame([("a", None, 2026), ("a", 7, None), (None, None, 1), (None, 7, 3)], "k1 string, k2 smallint, v smallint")
    for _ in range(2):
        out = database.export_upsert(df, Flaky(path), "t", ["k1", "k2"], parallelism=1, base_delay=0.01)
        with sqlite3.connect(path) as conn:
            conn.execute("UPDATE t SET v = 'later' WHERE k1 = 'a' AND k2 = 7")
        assert out.count() == 1 and out.first()["rows"] == 4
        with sqlite3.connect(path) as conn:  # reading the outcomes sent nothing again
            rows = conn.execute("SELECT k1, k2, v FROM t").fetchall()
        assert sorted(rows, key=repr) == sorted([("a", None, 2026), ("a", 7, "later"), (None, None, 1), (None, 7, 3)], key=repr)
        assert all(type(r[2]) is not float for r in rows)


def test_a_replay_changes_no_stored_row():
    conn = sqlite3.connect(":memory:")
    conn.execute("CREATE TABLE t (k TEXT UNIQUE, v TEXT, w TEXT)")
    send = database.upsert_statement("t", ["k", "v", "w"], ["k"])
    written = []
    for rows in ([("a", "1", None), ("b", None, "2")], [("a", "1", None), ("b", None, "2")], [("a", "1", "3"), ("b", None, None)]):
        before = conn.total_changes
        conn.executemany(send, rows)
        written.append(conn.total_changes - before)
    assert written == [2, 0, 2]
    assert conn.execute("SELECT k, v, w FROM t ORDER BY k").fetchall() == [("a", "1", "3"), ("b", None, None)]
