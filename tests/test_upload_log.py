"""The lines of a changing upload queue against plain Python over the newest versions."""

from __future__ import annotations

import pytest

from tests import brute
from vendaflow.schemas import SALES_COLUMNS
from vendaflow.sinks.versions import VersionStore
from vendaflow.sources.tables import read_table
from vendaflow.streaming.upload_log_stream import apply_changes, start_upload_log_stream


def _expected(log):
    """Loaded lines, rejected lines and verdicts of the newest version of each file."""
    newest = {}
    for r in log.collect():
        if r.file_id not in newest or r.seq > newest[r.file_id].seq:
            newest[r.file_id] = r
    loaded, rejected, states = [], [], {}
    for r in newest.values():
        if r.state == 0 and not r.deleted:
            state, lines, _ = brute.process(r.file_id, r.ExCompanyId, r.payload)
            states[r.file_id] = state
            loaded += [(r.file_id, r.seq, x["line_no"], *(x[c] for c in SALES_COLUMNS))
                       for x in lines if x["reason"] is None]
            rejected += [(r.file_id, r.seq, x["line_no"], x["reason"], x["raw_line"]) for x in lines if x["reason"]]
    return sorted(loaded, key=lambda x: x[:3]), sorted(rejected), states


def _stored(store):
    return (sorted(map(tuple, store.current_lines().collect()), key=lambda x: x[:3]),
            sorted(map(tuple, store.current_quarantine().collect())),
            {r.file_id: r.state for r in store.current_verdicts().collect()})


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_any_order_of_arrival_gives_the_newest_versions(spark, request, tmp_path, folder):
    log = read_table(spark, request.getfixturevalue(folder), "upload_log")
    landing = str(tmp_path / "landing")
    store = VersionStore(spark, str(tmp_path / "store"))
    # The latest changes come first; half of all arrive again after a restart.
    for part in (log.where("seq % 3 = 2"), log.where("seq % 3 < 2"), log.where("seq % 2 = 0")):
        part.coalesce(1).write.mode("append").parquet(landing)
        start_upload_log_stream(spark, landing, store, str(tmp_path / "checkpoint"), {"availableNow": True},
                                max_files_per_trigger=1).awaitTermination()
    expected = _expected(log)
    assert expected[0] and _stored(store) == expected


class Interrupted(VersionStore):
    def write_run(self, name, rows, run_id, source):
        if name == "versions":
            raise InterruptedError
        super().write_run(name, rows, run_id, source)


def test_an_interrupted_run_shows_nothing_and_can_be_repeated(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "upload_log")
    first, last = log.where("seq % 2 = 0"), log.where("seq % 2 = 1")
    store = VersionStore(spark, str(tmp_path / "store"))
    apply_changes(first, store, 0)
    before = _stored(store)
    with pytest.raises(InterruptedError):
        apply_changes(last, Interrupted(spark, store.root), 1)
    assert before == _expected(first) == _stored(store)
    for _ in range(2):
        apply_changes(last, store, 1)
        assert _stored(store) == _expected(log)
