"""Inbox ingestion: every file read once, repeats stored once, restarts lose nothing."""

import os
import shutil

import pytest

from caresight.streaming import inbox as module
from caresight.streaming.inbox import ingest_inbox, read_store

SCHEMA = "observation_id long, value_text string"


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    # Move the part file so the inbox holds plain files.
    part = [f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")][0]
    shutil.move(os.path.join(folder, name, part), os.path.join(folder, f"{name}.parquet"))
    shutil.rmtree(os.path.join(folder, name))


def test_restart_gives_same_rows_as_one_run(spark, tmp_path):
    inbox, staging = str(tmp_path / "inbox"), str(tmp_path / "staging")
    os.makedirs(inbox)
    os.makedirs(staging)
    store, ckpt, archive = str(tmp_path / "store"), str(tmp_path / "ckpt"), str(tmp_path / "archive")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, staging, "a", [(1, "x"), (2, "y"), (2, "y")])
    _land(spark, staging, "b", [(3, "z"), (1, "x")])
    shutil.move(os.path.join(staging, "a.parquet"), inbox)
    ingest_inbox(spark, inbox, store, ckpt, archive, schema, "observation_id")
    # A second run with nothing new changes nothing.
    ingest_inbox(spark, inbox, store, ckpt, archive, schema, "observation_id")
    shutil.move(os.path.join(staging, "b.parquet"), inbox)
    ingest_inbox(spark, inbox, store, ckpt, archive, schema, "observation_id")
    rows = sorted(tuple(r) for r in read_store(spark, store).collect())
    assert rows == [(1, "x"), (2, "y"), (3, "z")]
    # Files of committed batches are archived when the stream next commits, so 'a' has moved.
    assert "a.parquet" not in os.listdir(inbox)


def test_goes_on_after_a_stop_within_a_batch(spark, tmp_path, monkeypatch):
    inbox, store, staging = (str(tmp_path / name) for name in ("inbox", "store", "staging"))
    os.makedirs(inbox)
    os.makedirs(staging)
    run = lambda: ingest_inbox(spark, inbox, store, str(tmp_path / "ckpt"), str(tmp_path / "archive"), spark.createDataFrame([], SCHEMA).schema, "observation_id")
    write = module.write_batch

    def stopped(batch, batch_id, folder):
        write(batch.limit(1), batch_id, folder)
        raise RuntimeError("made-up stop")

    for name, rows in {"a": [(1, "x"), (1, "x"), (2, "y")], "b": [(2, "y"), (3, "z"), (4, "w")], "c": [(1, "x"), (4, "w"), (5, "v")]}.items():
        _land(spark, staging, name, rows)
        shutil.move(os.path.join(staging, f"{name}.parquet"), inbox)
        monkeypatch.setattr(module, "write_batch", stopped)
        with pytest.raises(Exception, match="made-up stop"):
            run()
        monkeypatch.setattr(module, "write_batch", write)
        run()
    assert sorted(tuple(r) for r in read_store(spark, store).collect()) == [(1, "x"), (2, "y"), (3, "z"), (4, "w"), (5, "v")]


def test_batches_do_not_read_the_store(spark, tmp_path):
    inbox, store, staging = (str(tmp_path / name) for name in ("inbox", "store", "staging"))
    os.makedirs(inbox)
    os.makedirs(staging)
    for k, name in enumerate("abc"):
        _land(spark, staging, name, [(n, "x") for n in range(50 * (k + 1))])
        shutil.move(os.path.join(staging, f"{name}.parquet"), inbox)
        query = ingest_inbox(spark, inbox, store, str(tmp_path / "ckpt"), str(tmp_path / "archive"), spark.createDataFrame([], SCHEMA).schema, "observation_id")
        # without what earlier batches stored, the stream still knows their keys
        shutil.rmtree(store) if name != "c" else None
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 150
    assert sorted(r[0] for r in read_store(spark, store).collect()) == list(range(100, 150))
