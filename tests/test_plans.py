"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql.functions import desc

from linkloom.operators import extract, rank
from linkloom.operators.flow import ScorePropagator, ScoreSpec
from linkloom.plans.saved_graph import rank_link_table
from linkloom.queries import dump, structure
from linkloom.queries.inputs import load_table_state
from linkloom.runtime.ordering import top_per_group
from linkloom.runtime.workspace import Workspace
from linkloom.sources.graph_files import read_graph
from linkloom.sources.tables import load_table
from linkloom.sources.text import scan_pages
from tests.support import datasets


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("tables"), **datasets.awkward_tables()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dump_parsing_uses_no_shuffle_or_python_udf(spark, tmp_path):
    (tmp_path / "dump").write_text(datasets.page("A", "B"))
    plan = get_executed_plan(extract.build_link_graph(scan_pages(spark, str(tmp_path))))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("<title>") == 1


def test_saved_rank_is_parsed_once(spark, tmp_path):
    (tmp_path / "graph").write_text("A\t1.0,,,,,B#####")
    assert (
        get_executed_plan(read_graph(spark, str(tmp_path), "text")).count(
            "regexp_extract"
        )
        == 1
    )


def test_link_table_is_ranked_without_temporary_copy(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.delattr(Workspace, "save")
    ranks = rank_link_table(
        load_table(spark, tables, "page_graph"), str(tmp_path / "ranks")
    )
    assert ranks.count() > 0 and ranks.sparkSession is spark


def test_count_pages_uses_column_pruning_and_predicate_pushdown(spark, tables):
    plan = get_executed_plan(dump.count_pages(spark, tables))
    assert "ReadSchema: struct<value:string>" in plan
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,))]" in plan


def test_each_iteration_adds_one_shuffle_of_partial_sums(spark, work, tables):
    state = load_table_state(spark, tables)
    with rank.merged_pages(state, work) as pages:
        propagator = ScorePropagator(pages, [ScoreSpec()], work)
        plan = get_executed_plan(propagator.advance(propagator.send(state), 5))
    partial_aggregates = re.findall(r"Exchange .*\n.*functions=\[(partial_\w+)", plan)
    assert partial_aggregates.count("partial_sum") == 6
    assert plan.count("InMemoryTableScan") == 5 == plan.count("ShuffledHashJoin")
    # The only other shuffle builds the cached pages; the plan repeats it under each cache scan.
    assert plan.count("Exchange") == 6 + 5


def test_self_links_are_filtered_before_shuffle(spark, tables):
    plan = get_executed_plan(structure.mutual_links(spark, tables))
    assert re.search(
        r"Exchange .*Filter [^\n]*NOT \(title#\d+ = target#\d+\)", plan, re.DOTALL
    )
    assert plan.count("Exchange") == 2


def test_top_k_limit_is_applied_before_shuffle(spark, tables):
    ranking = rank.project_ranks(load_table_state(spark, tables))
    assert "TakeOrderedAndProject" in get_executed_plan(rank.top_ranks(ranking))
    per_group_plan = get_executed_plan(
        top_per_group(ranking, ["title"], [desc("rank")], 3)
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", per_group_plan)
