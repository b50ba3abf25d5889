"""Compaction changes how tables are stored and nothing that a reader sees."""

from collections import Counter

import pytest

from conftest import folder
from ledgerflow import queries as Q
from ledgerflow.operators.silver import silver_backlog
from ledgerflow.plans import compaction, cycle, repair
from ledgerflow.plans.warehouse import batch_numbers, folded_dir
from ledgerflow.sources import tables


def seen(wh):
    def rows(df):
        return Counter(map(repr, df.collect()))

    latest = {}
    for r in wh.cursor_state().collect():
        if r.last_processed_ts is not None:
            latest[r.source_name] = max(latest.get(r.source_name, r.last_processed_ts), r.last_processed_ts)
    kinds = ("payin", "payout", "merchant", "account")
    return [rows(wh.facts()), *(rows(wh.raw_table(k)) for k in kinds), latest,
            rows(silver_backlog(wh.raw_table("payin"), wh.raw_table("payout"), wh.facts()))]


def test_readers_see_the_same_tables(spark):
    data = folder("sf0.001")
    wh, pages = Q.warehouse(spark, data, "test"), tables.feed_pages(spark, data)
    cycle.run_cycle(wh, pages)
    before = seen(wh)
    compaction.compact(wh)
    assert seen(wh) == before
    for table in (wh.raw_dir, wh.cursor_dir, wh.fact_dir):
        assert batch_numbers(spark, table) == [] and len(batch_numbers(spark, folded_dir(table))) == 1
    cycle.run_cycle(wh, pages)
    assert seen(wh) == before
    compaction.compact(wh)
    assert seen(wh) == before
    repair.refresh_statuses(wh, pages)
    after = seen(wh)
    compaction.compact(wh)
    assert seen(wh) == after


def test_a_stop_at_any_step_keeps_every_row_once(spark, monkeypatch):
    data = folder("sf0.001")
    wh = Q.warehouse(spark, data, "test")
    cycle.run_cycle(wh, tables.feed_pages(spark, data))
    before, write, left = seen(wh), type(wh).write_batch, [0]

    def stopping(self, *args):
        path = write(self, *args)
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        return path

    monkeypatch.setattr(type(wh), "write_batch", stopping)
    for steps in range(3):
        left[0] = steps
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.compact(wh)
        assert seen(wh) == before
