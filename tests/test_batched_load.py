"""The batched key-list load stopped part-way and resumed from its progress
table ends with the same rows as an uninterrupted run."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import ingest_jobs
from ledgerlens.sinks import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stop_and_resume_gives_the_same_rows(spark, sf0001, data_root):
    for folder in (sf0001, os.path.join(data_root, "odd")):
        whole = _rows(ingest_jobs.watchlist_batched_ingest(spark, folder, batches_per_commit=8))
        ws = ingest_jobs.Workspace(spark, "batched_resume")
        partial = ingest_jobs.watchlist_batched_ingest(spark, folder, batches_per_commit=8,
                                                       workspace=ws, stop_after_commits=2)
        committed = spark.read.parquet(ws.path("progress")).collect()
        assert sorted(r.batch_no for r in committed) == list(range(16))
        assert len(_rows(partial)) <= len(whole)
        resumed = ingest_jobs.watchlist_batched_ingest(spark, folder, batches_per_commit=8,
                                                       workspace=ws)
        assert _rows(resumed) == whole
        progress = [r.batch_no for r in spark.read.parquet(ws.path("progress")).collect()]
        assert len(progress) == len(set(progress)), "no batch is committed twice"


def test_a_stop_inside_a_write_loses_nothing(spark, sf0001, monkeypatch):
    whole = _rows(ingest_jobs.watchlist_batched_ingest(spark, sf0001))
    ws, upsert, calls = ingest_jobs.Workspace(spark, "batched_stop"), tables.upsert, []

    def stopping(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before the rows were written")
        upsert(*args, **options)
        if len(calls) == 3:
            raise RuntimeError("stopped before the progress was written")

    monkeypatch.setattr(tables, "upsert", stopping)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            ingest_jobs.watchlist_batched_ingest(spark, sf0001, workspace=ws)
    assert _rows(ingest_jobs.watchlist_batched_ingest(spark, sf0001, workspace=ws)) == whole


def test_loads_leave_no_staged_batches(spark, sf0001, tmp_path):
    ws = ingest_jobs.Workspace(spark, "clean", str(tmp_path))
    ingest_jobs.deals_ingest(spark, sf0001, workspace=ws)
    ingest_jobs.deals_history_ingest(spark, sf0001, workspace=ws)
    assert {p.name for p in tmp_path.rglob("*-batches")} and not list(tmp_path.rglob("*-batches/*"))
