"""Customer staging and record linkage against brute force."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators.customers import POINTS, same_person_groups, typed_customers
from ledgerlens.plans import customer_jobs, ingest_jobs
from tests.compare import assert_same, compare_query

PEOPLE = ("raw_row_id bigint, customer_id bigint, customer_name string, email string, phone string, "
          "country_code string, signup_date date")


def _near(a: str, b: str) -> bool:
    """Equal, or one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:])


def _groups(rows, threshold=4):
    root = {r.raw_row_id: r.raw_row_id for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[:i]:
            points = sum(p for c, p in POINTS.items() if a[c] is not None and b[c] is not None and (
                _near(a[c].lower(), b[c].lower()) if c == "customer_name" else a[c] == b[c]))
            if points >= threshold or (a.customer_id is not None and a.customer_id == b.customer_id):
                x, y = sorted((find(a.raw_row_id), find(b.raw_row_id)))
                root[y] = x
    size = {}
    for r in rows:
        size[find(r.raw_row_id)] = size.get(find(r.raw_row_id), 0) + 1
    return [(r.raw_row_id, r.customer_id, g, size[g]) for r in rows if size[g := find(r.raw_row_id)] > 1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_equal_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = typed_customers(spark.read.parquet(f"{data_dir}/raw_customers.parquet")).collect()
    want = _groups(rows)
    assert want
    assert_same(customer_jobs.duplicate_customers(spark, data_dir).collect(), want)


@pytest.mark.parametrize("threshold", [2, 3, 4, 6])
def test_names_one_character_apart(spark, threshold):
    # Made-up people who share everything but parts of their names.
    names = ["Ana Lima", "ana lima", "Anna Lima", "Ana Lma", "Ana Lime", "Aa Lma", "Bo", "B", "", None, "Ann Limo", "Xo"]
    rows = [(i, None, n, "a@x.example" if i % 3 else None, "1" if i % 2 else "2", "US", None if i % 5 else _day(i))
            for i, n in enumerate(names * 2)]
    people = spark.createDataFrame(rows, PEOPLE)
    assert_same(same_person_groups(people, threshold).collect(), _groups(people.collect(), threshold))


def _day(i):
    import datetime as dt
    return dt.date(2020, 1, 1 + i % 2)


def test_a_value_that_most_records_share_makes_no_pairs(spark):
    from ledgerlens.operators.customers import same_person_links

    people = spark.range(3000).selectExpr(
        "id AS raw_row_id", "id AS customer_id", "concat('P ', id * 7919) AS customer_name", "'info@x.example' AS email",
        "'1' AS phone", "CAST(NULL AS string) AS country_code", "CAST(NULL AS date) AS signup_date")
    assert same_person_links(people).count() < 3000 * 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_staging(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ws = ingest_jobs.Workspace(spark, "customers")
    for _ in range(2):
        compare_query(customer_jobs.customer_staging_load(spark, data_dir, workspace=ws),
                      customer_jobs.CUSTOMER_STAGING_LOAD_SQL, data_dir)
    rejected = spark.read.parquet(ws.path("rejects/staging_customers"))
    raw = typed_customers(spark.read.parquet(f"{data_dir}/raw_customers.parquet"))
    assert rejected.count() == raw.where("customer_id IS NULL").count() > 0
