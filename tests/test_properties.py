"""Laws of the operators checked on generated rows.

Rows are small and generated per example, with NULL keys, repeated keys and
repeated rows mixed in; each law is compared with a plain Python reading of
the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.periods import sunday_week
from ledgerlens.operators import batches, files, quality, reports
from ledgerlens.operators.merge import insert_or_replace, newest_merge
from ledgerlens.sinks import tables

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
amounts = st.one_of(st.none(), st.integers(min_value=-500, max_value=500))
days = st.dates(min_value=dt.date(2019, 12, 25), max_value=dt.date(2021, 1, 8))


def _rows_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 99), st.integers(0, 3)), max_size=25),
       st.lists(st.tuples(st.integers(1, 5), st.integers(0, 99), st.integers(0, 3)), max_size=25))
def test_insert_or_replace_is_last_wins_and_idempotent(spark, stored_rows, incoming_rows):
    schema = "k int, v int, seq int"
    stored = {}
    for k, v, s in stored_rows:
        stored[k] = (k, v, s)
    stored_df = _rows_df(spark, list(stored.values()), schema)
    # Incoming order: by seq, then position, so the order column is unique.
    ordered = [(k, v, s * 100 + i) for i, (k, v, s) in enumerate(incoming_rows)]
    incoming_df = _rows_df(spark, ordered, schema)
    expected = dict(stored)
    for k, v, s in sorted(ordered, key=lambda r: r[2]):
        expected[k] = (k, v, s)
    once = insert_or_replace(stored_df, incoming_df, ["k"], ["seq"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected.values())
    twice = insert_or_replace(once, incoming_df, ["k"], ["seq"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(expected.values())


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 99), st.integers(0, 50)), max_size=20),
       st.integers(1, 4))
def test_newest_merge_ignores_batch_order(spark, rows, cut):
    schema = "k int, v int, seq int"
    unique = [(k, v, s * 100 + i) for i, (k, v, s) in enumerate(rows)]
    first, second = unique[::cut], [r for i, r in enumerate(unique) if i % cut]
    empty = _rows_df(spark, [], schema)
    a = newest_merge(newest_merge(empty, _rows_df(spark, first, schema), ["k"], ["seq"]),
                     _rows_df(spark, second, schema), ["k"], ["seq"])
    b = newest_merge(newest_merge(empty, _rows_df(spark, second, schema), ["k"], ["seq"]),
                     _rows_df(spark, first, schema), ["k"], ["seq"])
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


@SETTINGS
@given(st.lists(keys, max_size=30), st.lists(keys, max_size=8))
def test_orphans_plus_matched_equal_the_child_count(spark, child_keys, parent_keys):
    child = _rows_df(spark, [(k,) for k in child_keys], "k int")
    parent = _rows_df(spark, [(k,) for k in parent_keys], "k int")
    orphans = quality.orphan_count(child, parent, "k").first()["orphan_count"]
    known = {k for k in parent_keys if k is not None}
    matched = sum(1 for k in child_keys if k is not None and k in known)
    assert orphans + matched == len(child_keys)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), days), st.integers(0, 9)), max_size=30))
def test_batch_counts_sum_to_the_row_count(spark, rows):
    df = _rows_df(spark, rows, "d date, b int")
    counts = batches.batch_counts(df, "d").collect()
    assert sum(r["record_count"] for r in counts) == len(rows)
    assert len(counts) == len({d for d, _ in rows})


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), days), amounts), min_size=1, max_size=30),
       st.integers(1, 5))
def test_reports_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(None if d is None else dt.datetime.combine(d, dt.time(13, 5)), a) for d, a in rows]
    df = spark.createDataFrame(data, "ts timestamp_ntz, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    spread = df.repartition(parts)
    for fn in (lambda x: reports.cumulative_avg(x, "ts", "amount", "week", "avg"),
               lambda x: reports.period_summary(x, "ts", "amount", "month"),
               lambda x: reports.top_per_group(x, "ts", "amount", 2)):
        assert sorted(map(str, fn(df).collect())) == sorted(map(str, fn(spread).collect()))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.booleans()), max_size=40), st.integers(1, 6))
def test_running_count_matches_a_sequential_count(spark, rows, block):
    data = [(g, i, f) for i, (g, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, pos long, f boolean")
    got = {(r.g, r.pos): r.counter for r in
           files.running_count(df, "g", "pos", F.col("f"), block=block).collect()}
    seen = {}
    for g, pos, f in data:
        seen[g] = seen.get(g, 0) + (1 if f else 0)
        assert got[(g, pos)] == seen[g]


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2030, 12, 31)),
                min_size=1, max_size=40))
def test_sunday_week_counts_sundays_since_new_year(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week("d").alias("w")).collect()}
    for d in dates:
        week, day = 1, dt.date(d.year, 1, 1)
        while day < d:
            day += dt.timedelta(days=1)
            if day.isoweekday() == 7:
                week += 1
        assert got[d] == week


def test_replayed_upsert_changes_nothing(spark, tmp_path):
    db = tables.create_database(spark, "prop_replay", str(tmp_path / "db"))
    name = f"{db}.t"
    tables.ensure_table(spark, name, "k int, v string, seq int", ["k"], str(tmp_path / "t"))
    batch = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (1, "c", 3), (3, None, 4)],
                                  "k int, v string, seq int")
    tables.upsert(spark, name, batch, ["seq"])
    first = sorted(tuple(r) for r in spark.table(name).collect())
    tables.upsert(spark, name, batch, ["seq"])
    tables.upsert(spark, name, batch.limit(0), ["seq"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == first == [
        (1, "c", 3), (2, "b", 2), (3, None, 4)]
    assert os.path.isdir(str(tmp_path / "t"))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**7), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=5))
def test_counter_keeps_the_last_characters_of_the_padded_number(spark, numbers, width):
    from ledgerlens.functions.text import last_chars_counter

    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    got = [r[0] for r in df.select(last_chars_counter("n", width)).collect()]
    assert got == [("0" * width + str(n))[-width:] for n in numbers]
