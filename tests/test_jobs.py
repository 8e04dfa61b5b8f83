"""End-to-end job tests, mostly run through the CLI."""

import datetime
import subprocess
import sys
from pathlib import Path

import pytest

from linkloom.cli import main
from linkloom.plans import dump_care, maintenance
from linkloom.plans.corpus import rank_corpus
from linkloom.plans.restartable import RestartableRanking
from linkloom.queries import changes, inputs_sql
from linkloom.runtime.workspace import session_settings
from linkloom.sources.tables import SCHEMAS, load_table
from tests.support import plain
from tests.support.compare import run_sql
from tests.support.datasets import at, page, write_tables
from tests.support.plain import collect_by_title, frame, make_link_graph

PAGES = [
    ("A", ["B", "C"]),
    ("A", ["C"]),
    ("B", ["C"]),
    ("C", ["A", "Nowhere"]),
    ("D", ["C"]),
]
EDGE_CASE_PAGES = [
    *PAGES,
    ("t\tab", ["x,,,,,y"]),
    ("x,,,,,y", ["C#"]),
    ("C#", ["t\tab", "A"]),
]


def write_dump(directory, pages=PAGES):
    path = directory / "dump.xml"
    path.write_text("".join(page(title, *links) + "\n" for title, links in pages))
    return str(path)


def expected_ranks(pages=PAGES, iterations=10, **options):
    rows = [(title, links, 1 / len(pages)) for title, links in pages]
    return pytest.approx(plain.ranks(rows, iterations, **options))


def read_published_ranks(output_dir):
    (part_file,) = output_dir.glob("part-*")
    lines = (line.rpartition("\t") for line in part_file.read_text().splitlines())
    ranks = {title: float(rank) for title, _, rank in lines}
    assert list(ranks.values()) == sorted(ranks.values(), reverse=True)
    return ranks


def run(*args):
    return main([str(arg) for arg in args])


def test_cli_ranks_dump_in_subprocess(tmp_path):
    command = [
        sys.executable,
        "-m",
        "linkloom",
        "rank",
        write_dump(tmp_path),
        tmp_path / "out",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert read_published_ranks(tmp_path / "out") == expected_ranks()


def test_rank_corpus_returns_ranking_without_output_path(spark, tmp_path):
    assert (
        collect_by_title(rank_corpus(spark, write_dump(tmp_path)), "rank")
        == expected_ranks()
    )


def test_failed_job_exits_nonzero_and_preserves_existing_output(spark, tmp_path):
    assert run("rank", write_dump(tmp_path), tmp_path / "out", "--iterations", 2) == 0
    assert run("rank", tmp_path / "absent", tmp_path / "out") == 1
    assert read_published_ranks(tmp_path / "out") == expected_ranks(iterations=2)


def test_rejects_output_directory_containing_input(spark, tmp_path):
    output_dir = tmp_path / "with space"
    output_dir.mkdir()
    assert run("rank", write_dump(output_dir), output_dir) == 1
    assert (output_dir / "dump.xml").exists()


def test_ranking_can_run_stage_by_stage(spark, tmp_path):
    initial_dir, step1_dir, step2_dir, output_dir = (
        tmp_path / name for name in ("start", "first", "second", "out")
    )
    assert (
        run("build-graph", write_dump(tmp_path), initial_dir, "--format", "text") == 0
    )
    assert run("step", initial_dir, step1_dir, "--format", "text") == 0
    assert run("step", step1_dir, step2_dir) == 0
    assert run("sort", step2_dir, output_dir) == 0
    assert read_published_ranks(output_dir) == expected_ranks(iterations=2)
    assert run("resume", step2_dir, 2, output_dir) == 0
    assert read_published_ranks(output_dir) == expected_ranks()
    assert run("resume", step2_dir, 11, output_dir) == 1


def test_ranks_link_table_with_custom_parameters(spark, tmp_path):
    frame(spark, PAGES, "title STRING, links ARRAY<STRING>").write.parquet(
        str(tmp_path / "table")
    )
    options = "--iterations", 3, "--damping", 0.5, "--reset", 2
    assert run("rank-table", tmp_path / "table", tmp_path / "out", *options) == 0
    ranks = collect_by_title(spark.read.parquet(str(tmp_path / "out")), "rank")
    assert ranks == expected_ranks(iterations=3, damping=0.5, reset=2)


@pytest.mark.parametrize(("stop", "n_left_over"), [(1, 0), (2, 0), (3, 1)])
def test_restart_resumes_from_checkpoint_without_dump_and_cleans_up(
    spark, tmp_path, stop, n_left_over
):
    progress_dir = tmp_path / "progress"
    paths = (
        write_dump(tmp_path, EDGE_CASE_PAGES),
        str(tmp_path / "out"),
        str(progress_dir),
    )
    interrupted_job = RestartableRanking(spark, *paths, iterations=4)
    interrupted_job.advance_to(stop)
    assert len(list(progress_dir.iterdir())) == 1

    # Simulate a partially written checkpoint and add a file that the job does not own.
    partial_checkpoint = Path(interrupted_job.save_folder(stop + 1))
    partial_checkpoint.mkdir()
    (partial_checkpoint / "part-0.parquet").write_bytes(b"PAR1 cut off")
    (progress_dir / "notes.txt").write_text("not the job's")
    Path(paths[0]).unlink()

    assert (
        RestartableRanking(spark, *paths, iterations=4, damping=0.5).last_complete()
        == 0
    )
    assert RestartableRanking(spark, *paths, iterations=4).run() == stop
    assert read_published_ranks(tmp_path / "out") == expected_ranks(EDGE_CASE_PAGES, 4)
    assert (progress_dir / "notes.txt").exists()
    # The restarted job must not delete a checkpoint it never overwrote, but it is never reused.
    assert len(list(progress_dir.glob("ranking-*"))) == n_left_over
    assert interrupted_job.last_complete() == 0


def test_restart_after_final_iteration_only_publishes(spark, tmp_path):
    paths = write_dump(tmp_path), str(tmp_path / "out")
    RestartableRanking(
        spark, *paths, str(tmp_path / "progress"), iterations=2
    ).advance_to(2)
    Path(paths[0]).unlink()
    assert (
        run("rank", *paths, "--iterations", 2, "--progress-dir", tmp_path / "progress")
        == 0
    )
    assert read_published_ranks(tmp_path / "out") == expected_ranks(iterations=2)


def test_import_dump_writes_table_of_numbered_lines(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n * 7 % 300}" for n in range(300)]
        for name in ("a b.xml", "c.xml")
    }
    (tmp_path / "dump").mkdir()
    for name, values in lines_by_file.items():
        (tmp_path / "dump" / name).write_text("\n".join(values))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        assert run("import-dump", tmp_path / "dump", tmp_path / "data") == 0
    expected = [
        (name, value) for name, values in lines_by_file.items() for value in values
    ]
    lines_df = load_table(spark, str(tmp_path / "data"), "dump_lines")
    assert sorted(lines_df.collect()) == [
        (n, *line) for n, line in enumerate(expected, start=1)
    ]


def test_dump_files_are_ingested_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    for name in "AB":
        (input_dir / f"{name}.xml").write_text(page(name, "Hub"))
        assert run("stream", "dump-ingest", input_dir, store_dir, "--text") == 0
    graph_df = spark.read.parquet(str(store_dir / "graph"))
    assert sorted(graph_df.collect()) == [
        ("A.xml", "A", ["Hub"]),
        ("B.xml", "B", ["Hub"]),
    ]


# Synthetic lines, with pages intentionally split and truncated.
LINES = [
    page("A"),
    "<page><title>B</title>",
    "<text></text></page>",
    None,
    page("A"),
    "<page>cut",
]


def dump_lines(spark):
    return frame(
        spark, [(n, "f", line) for n, line in enumerate(LINES)], SCHEMAS["dump_lines"]
    )


def test_invalid_lines_are_quarantined(spark, tmp_path):
    dump_care.validate_dump(dump_lines(spark), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path)).select(
        "line_id", "status", "value"
    )
    statuses = ["no_text", "untitled", "empty", "repeated_title", "untitled"]
    assert sorted(quarantined_df.collect()) == list(
        zip(range(1, 6), statuses, LINES[1:])
    )


def test_repaired_dump_contains_only_complete_pages(spark, tmp_path):
    dump_care.repair_dump(
        dump_lines(spark), str(tmp_path / "dump"), str(tmp_path / "aside")
    )
    repaired = sorted(
        line for (line,) in spark.read.text(str(tmp_path / "dump")).collect()
    )
    assert repaired == [
        page("A"),
        page("A"),
        "<page><title>B</title> <text></text></page>",
    ]
    assert spark.read.parquet(str(tmp_path / "aside")).select("value").collect() == [
        ("<page>cut",)
    ]


def make_change_feed(spark, *edits):
    """Build a change feed from (change_id, title, hours, links); ``links=None`` is a delete."""
    rows = [
        (
            change_id,
            title,
            "delete" if links is None else "put",
            at(hours),
            at(0),
            page("", *links or []),
        )
        for change_id, title, hours, links in edits
    ]
    return frame(spark, rows, SCHEMAS["page_changes"])


def test_merge_ignores_stale_and_duplicate_edits(spark, tmp_path):
    graph = maintenance.StoredGraph(spark, str(tmp_path))
    graph.start_from(make_link_graph(spark, {"A": ["B"], "B": ["A"], "C": []}))
    on_time_df = make_change_feed(spark, (1, "A", 5, ["C"]), (2, "B", 5, None))
    for batch_df in (
        on_time_df,
        make_change_feed(spark, (3, "A", 4, ["Old"]), (4, "B", 4, ["Old"])),
        on_time_df,
    ):
        maintenance.StoredGraph(spark, str(tmp_path)).merge(batch_df)
        assert collect_by_title(graph.read(), "links", "change_id") == {
            "A": (["C"], 1),
            "C": ([], None),
        }


def test_backfill_overwrites_only_the_requested_week(spark, tmp_path):
    week1 = datetime.date(2024, 3, 4)
    week2 = datetime.date(2024, 3, 11)
    base_df = make_link_graph(spark, {"A": []})

    def write_history(edits, weeks=None):
        history_df = maintenance.write_weekly_ranks(
            base_df, make_change_feed(spark, *edits), str(tmp_path), weeks
        )
        return sorted((row.week_start, row.title) for row in history_df.collect())

    week1_rows = [(week1, "A"), (week1, "B")]
    assert write_history([(1, "B", 167, []), (2, "A", 168, None)]) == [
        *week1_rows,
        (week2, "B"),
    ]
    assert write_history([(3, "C", 1, [])], [week2]) == [
        *week1_rows,
        (week2, "A"),
        (week2, "C"),
    ]
    assert write_history([(4, "A", 1, None)], [week2]) == week1_rows


def test_warm_start_overwrites_stored_ranks_with_converged_ranks(
    spark, data_dir, tmp_path
):
    statement = "SELECT title, links, title NOT IN (SELECT title FROM base) AS is_new FROM edited"
    pages = run_sql(inputs_sql.query(inputs_sql.EDITED_DUMP, statement), data_dir)
    changes.rerank_warm_start(spark, data_dir, str(tmp_path / "ranks"))
    stored_df = spark.read.parquet(str(tmp_path / "ranks"))
    expected = plain.settled_ranks({row["title"]: row["links"] for row in pages})
    assert collect_by_title(stored_df, "rank") == pytest.approx(expected, rel=0.01)
    assert collect_by_title(stored_df, "is_new") == {
        row["title"]: row["is_new"] for row in pages
    }
