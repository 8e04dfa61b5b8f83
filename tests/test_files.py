"""Tests for reading and writing text files, saved graphs and rankings."""

import gzip
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from linkloom.queries import exchange, exchange_sql
from linkloom.runtime import files
from linkloom.runtime.workspace import session_settings
from linkloom.sources import graph_files, ranking_files, text
from linkloom.sources.batch_table import BatchTable
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plain import frame

STATE_SCHEMA = "title STRING, links ARRAY<STRING>, rank DOUBLE"
RANKING_SCHEMA = "title STRING, rank DOUBLE"


def list_part_files(directory):
    return sorted(path for path in directory.iterdir() if path.name[0] not in "._")


def read_part_files(directory):
    return b"".join(path.read_bytes() for path in list_part_files(directory)).decode()


def test_commas_inside_braces_do_not_split_a_path_list():
    assert text.split_paths("a,b/{c,{d,e}}*,f") == ["a", "b/{c,{d,e}}*", "f"]
    assert text.split_paths(["a,b"]) == ["a,b"]
    with pytest.raises(ValueError, match="empty path"):
        text.split_paths("a,,b")


def test_reads_lines_from_files_directories_and_globs(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "one + only.xml").write_bytes("a\r\nb\rc\u2028d\n\n  \n".encode())
    (tmp_path / "folder" / "packed.gz").write_bytes(gzip.compress(b"e\ne"))
    for name in "xyz":
        (tmp_path / f"glob-{name}").write_text(name)
    paths = ",".join(
        f"{tmp_path}/{name}" for name in ("one + only.xml", "folder", "glob-{x,y}")
    )
    lines_df = text.scan_pages(spark, paths)
    assert Counter(map(tuple, lines_df.collect())) == Counter(
        [("one + only.xml", value) for value in ["a", "b", "c\u2028d", "", "  "]]
        + [("packed.gz", "e"), ("packed.gz", "e"), ("glob-x", "x"), ("glob-y", "y")]
    )


@pytest.mark.parametrize("missing", ["absent", "absent-*"])
def test_missing_path_or_unmatched_glob_raises(spark, tmp_path, missing):
    (tmp_path / "present").write_text("a")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text.scan_pages(spark, f"{tmp_path}/present,{tmp_path}/{missing}")


def test_text_format_has_fixed_layout_and_round_trips(spark, tmp_path):
    rows = [
        ("A", ["B", "C"], 0.25),
        ("B", [], 5e-6),
        ("C", ["", "A"], 0.15),
        ("D", [",#x "], -0.0),
    ]
    graph_files.write_graph(frame(spark, rows, STATE_SCHEMA), str(tmp_path), "text")
    assert read_part_files(tmp_path).splitlines() == [
        "A\t0.25,,,,,B#####C#####",
        "B\t5.0E-6,,,,,",
        "C\t0.15,,,,,#####A#####",
        "D\t0.0,,,,,,#x #####",
    ]
    assert (
        sorted(graph_files.read_graph(spark, str(tmp_path), "text").collect()) == rows
    )


UNSERIALIZABLE_ROWS = [
    ("t\tab", [], 1.0),
    ("A", ["C#", "D"], 1.0),
    ("B", ["x,,,,,y"], 1.0),
    ("C", [], math.inf),
]


def test_parquet_round_trips_rows_unsupported_by_text_format(spark, tmp_path):
    graph_files.write_graph(
        frame(spark, UNSERIALIZABLE_ROWS, STATE_SCHEMA), str(tmp_path)
    )
    assert sorted(graph_files.read_graph(spark, str(tmp_path)).collect()) == sorted(
        UNSERIALIZABLE_ROWS
    )


def test_text_format_quarantines_unserializable_rows_or_raises(spark, tmp_path):
    state_df = frame(spark, [*UNSERIALIZABLE_ROWS, ("Fine", [], 1.0)], STATE_SCHEMA)
    graph_files.write_graph(
        state_df, str(tmp_path / "graph"), "text", str(tmp_path / "rejects")
    )
    with pytest.raises(PySparkException, match="would garble"):
        graph_files.write_graph(state_df, str(tmp_path / "graph"), "text")
    assert read_part_files(tmp_path / "graph") == "Fine\t1.0,,,,,\n"
    assert sorted(spark.read.parquet(str(tmp_path / "rejects")).collect()) == sorted(
        UNSERIALIZABLE_ROWS
    )


def test_invalid_lines_are_quarantined_with_status(spark, tmp_path):
    # Synthetic lines, two of them intentionally corrupted.
    (tmp_path / "graph").write_text(
        "D\t0.15,,,,,A##########\nno tab here\nE\tmuch,,,,,\n"
    )
    state_df = graph_files.read_graph(
        spark, f"{tmp_path}/graph", "text", f"{tmp_path}/rejects"
    )
    assert state_df.collect() == [("D", ["A"], 0.15)]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select("value", "status")
    assert dict(rejects_df.collect()) == {
        "no tab here": "empty",
        "E\tmuch,,,,,": "malformed",
    }


@pytest.mark.parametrize(
    "way", ["parts", "joined by the file system", "written by one task"]
)
def test_write_ranking_overwrites_output_with_sorted_full_precision_lines(
    spark, tmp_path, as_if_large, monkeypatch, way
):
    if way == "written by one task":
        monkeypatch.setattr(files, "can_concatenate", lambda *_: False)
    (tmp_path / "part-99999").write_text("stale\t1.0\n")
    rows = [
        ("Zoë", 0.15),
        ("1999", 2.5),
        ('"Q" x', 0.15),
        (" t\tab ", 0.1 + 0.2),
        ("Z:z", 10.25),
    ]
    ranking_files.write_ranking(
        frame(spark, rows, RANKING_SCHEMA), str(tmp_path), way != "parts"
    )
    assert read_part_files(tmp_path) == (
        'Z:z\t10.25\n1999\t2.5\n t\tab \t0.30000000000000004\n"Q" x\t0.15\nZoë\t0.15\n'
    )
    assert (len(list_part_files(tmp_path)) > 1) == (way == "parts")
    assert (tmp_path / "_SUCCESS").exists()
    assert sorted(ranking_files.load_ranking(spark, str(tmp_path)).collect()) == sorted(
        rows
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_preserves_leading_byte_order_mark_in_title(
    spark, tmp_path, as_if_large, single_file
):
    state_df = frame(
        spark, [(f"\ufeff{n}", [], float(n)) for n in range(12)], STATE_SCHEMA
    )
    graph_path = str(tmp_path / "graph")
    ranking_path = str(tmp_path / "ranking")
    graph_files.write_graph(state_df, graph_path, "text")
    ranking_files.write_ranking(
        graph_files.read_graph(spark, graph_path, "text"), ranking_path, single_file
    )
    result_df = ranking_files.load_ranking(spark, ranking_path)
    assert sorted(result_df.collect()) == sorted(state_df.drop("links").collect())


def test_single_file_write_task_does_not_sort(
    spark, tmp_path, as_if_large, monkeypatch
):
    plans = []

    def spy_line_writer(df, line):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return text.line_writer(df, line)

    monkeypatch.setattr(files, "can_concatenate", lambda *_: False)
    monkeypatch.setattr(ranking_files, "line_writer", spy_line_writer)
    ranking_df = spark.range(500).selectExpr("'P' AS title", "double(id) AS rank")
    ranking_files.write_ranking(ranking_df, str(tmp_path))
    assert "Coalesce 1" in plans[0] and "Sort" not in plans[0]
    assert read_part_files(tmp_path) == "".join(
        f"P\t{n}.0\n" for n in reversed(range(500))
    )


def test_title_with_newline_raises_and_preserves_existing_ranking(spark, tmp_path):
    ranking_files.write_ranking(
        frame(spark, [("a", 1.0)], RANKING_SCHEMA), str(tmp_path)
    )
    with pytest.raises(PySparkException, match="no ranking line can hold"):
        ranking_files.write_ranking(
            frame(spark, [("a\nb", 1.0)], RANKING_SCHEMA), str(tmp_path)
        )
    assert read_part_files(tmp_path) == "a\t1.0\n"


def test_line_numbers_are_correct_across_input_splits(spark, work, tmp_path):
    (tmp_path / "part-0").write_text("".join(f"P{n}\t{n}\n" for n in range(1, 1001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = ranking_files.load_numbered_ranking(str(tmp_path), work).collect()
    assert sorted(lines) == [(n, f"P{n}", n, "part-0") for n in range(1, 1001)]


def test_ranking_part_files_are_globally_ordered(spark, data_dir):
    rows = collect_rows(
        exchange.write_ranking_parts(spark, data_dir).orderBy("position")
    )
    file_numbers = [row.pop("file_no") for row in rows]
    assert file_numbers == sorted(file_numbers)
    assert set(file_numbers) == set(range(1, len(set(file_numbers)) + 1))
    assert len(set(file_numbers)) >= min(2, len(rows))
    assert_same_rows(rows, run_sql(exchange_sql.WRITE_RANKING, data_dir))


def make_totals_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return BatchTable(
        spark, str(path), "key STRING, n BIGINT", sum_by_key, folders_per_merge=2
    )


def test_batch_writes_are_idempotent_across_retries_and_compaction(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    assert table.read().collect() == []
    for batch_id in range(8):
        for _ in range(2):
            table.write(frame(spark, [("a", 1)], "key STRING, n BIGINT"), batch_id)
    assert table.read().collect() == [("a", 8)]
    assert table.read(before=7).collect() == [("a", 7)]
    assert len(list(tmp_path.iterdir())) < 8


def test_compaction_is_incremental_and_only_reports_superseded_dirs_from_other_runs(
    spark, tmp_path
):
    for batch_id in range(7):
        table = make_totals_table(spark, tmp_path)
        table.write(frame(spark, [("a", 1)], "key STRING, n BIGINT"), batch_id)
    active_dirs = {
        path.name for path in tmp_path.iterdir() if str(path) not in table.superseded()
    }
    assert active_dirs == {
        "merged-0000000003-0-2",
        "merged-0000000005-4-1",
        "batch-0000000006",
    }
    assert len(table.superseded()) == 8
    assert table.read().collect() == [("a", 7)]


def test_incomplete_batch_is_ignored_and_rewritten(spark, tmp_path):
    batch_df = frame(spark, [("a", 1)], "key STRING, n BIGINT")
    for batch_id in range(2):
        make_totals_table(spark, tmp_path).write(batch_df, batch_id)
    (max(tmp_path.iterdir()) / files.COMPLETE_MARKER).unlink()
    table = make_totals_table(spark, tmp_path)
    assert (table.read().collect(), table.next_batch_id()) == ([("a", 1)], 1)
    table.write(batch_df, 1)
    assert table.read().collect() == [("a", 2)]
