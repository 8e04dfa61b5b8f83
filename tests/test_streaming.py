"""Check that streaming jobs reach the same state regardless of batching, order or failures."""

import datetime
from pathlib import Path

import pytest

from linkloom.operators import changes
from linkloom.runtime import files
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.crawl import InlinkCounts, TrendingTargets
from linkloom.streaming.edits import (
    CurrentGraph,
    KeyPageAlerts,
    LinkDeltas,
    RankRefresh,
)
from linkloom.streaming.ingest import DumpIngest
from linkloom.streaming.job import read_table_stream
from tests.support import plain
from tests.support.compare import collect_rows
from tests.support.datasets import at, page
from tests.support.plain import collect_by_title, frame

DUMP = [
    (1, "f", page("A", "B", "C")),
    (2, "f", page("B", "A")),
    (3, "g", page("C", "A")),
]


def put(change_id, title, hours, *links):
    return change_id, title, "put", at(hours), at(100), page("", *links)


def delete(change_id, title, hours):
    return change_id, title, "delete", at(hours), at(100), None


# In both feeds, the second batch has a duplicate from the first batch and late-arriving rows.
CHANGE_BATCHES = [
    [put(1, "A", 9, "B", "D"), delete(2, "C", 9), put(3, "D", 9)],
    [delete(2, "C", 9), put(4, "A", 3), put(5, "C", 3, "B"), put(6, None, 3, "B")],
]
CRAWL_BATCHES = [
    [
        (1, "s", "Hub", 1, at(30)),
        (2, "t", "Hub", 1, at(31)),
        (3, None, "Hub", 1, at(0)),
    ],
    [(1, "s", "Hub", 1, at(30)), (4, "s", "Hub", 1, at(23)), (5, "u", "u", 1, at(50))],
]
# Covers duplicates within and across batches, missing endpoints, IDs and timestamps, and a link
# whose first-seen time moves earlier twice.
EDGE_CASE_CRAWL_BATCHES = [
    [
        (1, "s", "Hub", 1, at(50)),
        (1, "s", "Hub", 1, at(50)),
        (2, "t", "Hub", None, None),
    ],
    [(3, "s", "Hub", 1, at(30)), (4, "", "Hub", 1, at(0)), (5, "s", None, 1, at(0))],
    [(1, "s", "Hub", 1, at(50)), (6, "s", "Hub", 1, at(2)), (7, "s", "", 1, at(0))],
    [(None, "s", "hub", 1, at(25)), (None, "t", "hub", 1, at(26))],
    [],
]


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job batch by batch, then replay the last batch to simulate a failure before commit."""

    def run(job_cls, table, batches, *args):
        input_dir = str(tmp_path / "inbox")
        store_dir = tmp_path / "store"

        def process_available():
            job = job_cls(spark, str(store_dir), *args)
            job.drain(read_table_stream(spark, input_dir, table))
            return job

        for batch in batches:
            frame(spark, batch, SCHEMAS[table]).write.mode("append").parquet(input_dir)
            process_available()
        for commit in (store_dir / "checkpoint" / "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit.unlink()
        return process_available().result()

    return run


@pytest.fixture
def dump(spark):
    return frame(spark, DUMP, SCHEMAS["dump_lines"])


def collect_sorted_tuples(df, *columns):
    return sorted(
        tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))
    )


def test_dump_lines_are_ingested_exactly_once(replay):
    graph = replay(DumpIngest, "dump_lines", [DUMP[:2], [DUMP[2], (4, "g", None)]])
    assert collect_sorted_tuples(graph) == [
        (1, "f", "A", ["B", "C"]),
        (2, "f", "B", ["A"]),
        (3, "g", "C", ["A"]),
    ]


def test_inlink_counts_deduplicate_events_and_referrers(replay):
    assert collect_sorted_tuples(
        replay(InlinkCounts, "crawl_links", CRAWL_BATCHES)
    ) == [
        ("Hub", 3, 2, at(23), at(31)),
        ("u", 1, 1, at(50), at(50)),
    ]


def test_inlink_counts_and_timestamps_handle_edge_case_events(replay):
    assert collect_sorted_tuples(
        replay(InlinkCounts, "crawl_links", EDGE_CASE_CRAWL_BATCHES)
    ) == [
        ("Hub", 4, 2, at(2), at(50)),
        ("hub", 0, 2, at(25), at(26)),
    ]


def test_event_timestamp_is_emitted_once(replay, monkeypatch):
    facts = []

    def capture_update(job, batch_df, batch_id):
        facts.extend(batch_df.collect())

    monkeypatch.setattr(InlinkCounts, "update", capture_update)
    replay(InlinkCounts, "crawl_links", CRAWL_BATCHES[:1])
    assert {fact.source for fact in facts} == {"s", "t", None}
    assert {fact.link_id for fact in facts if fact.seen_at} == {1, 2}


EXPECTED_TRENDS = [(datetime.date(2024, 3, day), "Hub", 1, 1) for day in (4, 5)]


def test_late_event_moves_link_to_earlier_date(replay):
    assert (
        collect_sorted_tuples(replay(TrendingTargets, "crawl_links", CRAWL_BATCHES))
        == EXPECTED_TRENDS
    )


def test_edge_case_links_are_counted_on_first_seen_date(replay):
    assert collect_sorted_tuples(
        replay(TrendingTargets, "crawl_links", EDGE_CASE_CRAWL_BATCHES)
    ) == [
        (datetime.date(2024, 3, 4), "Hub", 1, 1),
        (datetime.date(2024, 3, 5), "hub", 1, 2),
    ]


def test_failure_before_batch_commit_causes_no_data_loss(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    for batch in CRAWL_BATCHES:
        frame(spark, batch, SCHEMAS["crawl_links"]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    stream = read_table_stream(spark, input_dir, "crawl_links", 1)
    mark_complete = files.mark_complete

    def fail_on_last_table(session, path):
        if "gains" in path and path.endswith("1"):
            raise OSError("made-up failure")
        mark_complete(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(files, "mark_complete", fail_on_last_table)
        TrendingTargets(spark, store_dir).drain(stream)
    job = TrendingTargets(spark, store_dir)
    job.drain(stream)
    assert collect_sorted_tuples(job.result()) == EXPECTED_TRENDS


def test_late_edit_does_not_overwrite_newer_edit(replay):
    assert collect_sorted_tuples(
        replay(CurrentGraph, "page_changes", CHANGE_BATCHES)
    ) == [
        ("A", 1, at(9), False, ["B", "D"]),
        ("C", 2, at(9), True, []),
        ("D", 3, at(9), False, []),
    ]


def test_late_edit_corrects_deltas_of_next_edit(replay, dump):
    deltas = replay(LinkDeltas, "page_changes", CHANGE_BATCHES, dump)
    assert collect_sorted_tuples(deltas, "change_id", "target", "delta") == [
        (1, "B", "added"),
        (1, "D", "added"),
        (2, "B", "removed"),
        (4, "B", "removed"),
        (4, "C", "removed"),
        (5, "A", "removed"),
        (5, "B", "added"),
    ]


def test_versions_compared_per_batch_do_not_grow_with_history(
    spark, dump, tmp_path, monkeypatch
):
    edit_counts = []
    link_differences = changes.link_differences

    def spy_link_differences(base, edits, work):
        edit_counts.append(edits.count())
        return link_differences(base, edits, work)

    monkeypatch.setattr(changes, "link_differences", spy_link_differences)
    job = LinkDeltas(spark, str(tmp_path), dump)
    for batch_id in range(5):
        batch = [
            put(n, "Hot", n, f"T{n}") for n in range(20 * batch_id, 20 * batch_id + 20)
        ]
        job.update(
            changes.parse_edits(frame(spark, batch, SCHEMAS["page_changes"])), batch_id
        )
    assert edit_counts == [20, 21, 21, 21, 21]
    assert job.result().count() == 199


def test_state_updates_per_batch_do_not_grow_with_history(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = TrendingTargets(spark, str(tmp_path / "store"))
    for offset in range(0, 40, 10):
        rows = [(n, f"s{n}", "Hub", 1, at(1)) for n in range(offset + 10)]
        frame(spark, rows, SCHEMAS["crawl_links"]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    query = job.start(read_table_stream(spark, input_dir, "crawl_links", 1))
    query.awaitTermination()
    operators = [
        operator for batch in query.recentProgress for operator in batch.stateOperators
    ]
    assert [operator.numRowsUpdated for operator in operators] == [10] * 8
    assert collect_sorted_tuples(job.result(), "n_new") == [(40,)]


def test_new_link_is_looked_up_once_per_state_store(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = TrendingTargets(spark, str(tmp_path / "store"))
    rows = [(n, f"s{n}", "Hub", 1, at(1)) for n in range(10)]
    frame(spark, rows, SCHEMAS["crawl_links"]).write.parquet(input_dir)
    query = job.start(read_table_stream(spark, input_dir, "crawl_links"))
    query.awaitTermination()
    operators = query.recentProgress[0].stateOperators
    assert max(
        operator.customMetrics["rocksdbGetCount"] for operator in operators
    ) == len(rows)


def test_state_stores_do_not_preallocate_disk_space(spark, replay, monkeypatch):
    local_dir = Path(spark.sparkContext._temp_dir).parent
    update = TrendingTargets.update
    existing_stores = set(local_dir.glob("StateStoreId*"))
    allocated_bytes = []

    def update_and_measure_disk(job, batch_df, batch_id):
        update(job, batch_df, batch_id)
        if not allocated_bytes:
            for store in set(local_dir.glob("StateStoreId*")) - existing_stores:
                allocated_bytes.extend(
                    file.stat().st_blocks * 512 for file in store.rglob("MANIFEST-*")
                )

    monkeypatch.setattr(TrendingTargets, "update", update_and_measure_disk)
    replay(TrendingTargets, "crawl_links", CRAWL_BATCHES[:1])
    assert 0 < max(allocated_bytes) < 2**20


def test_published_ranking_matches_final_graph(replay, dump):
    final_graph = [("A", ["B", "D"], 1 / 3), ("B", ["A"], 1 / 3), ("D", [], 1 / 3)]
    ranking = replay(RankRefresh, "page_changes", CHANGE_BATCHES, dump)
    assert collect_by_title(ranking, "rank") == pytest.approx(
        plain.ranks(final_graph, 10)
    )


def test_destructive_edit_to_key_page_alerts_once(replay, dump):
    alerts = replay(KeyPageAlerts, "page_changes", CHANGE_BATCHES, dump, 0.5)
    assert collect_sorted_tuples(alerts, "change_id", "title", "reason") == [
        (2, "C", "deleted"),
        (4, "A", "no_links"),
    ]
