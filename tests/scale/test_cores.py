"""Tests for k-core decomposition over many iterations that each update only a few pages."""

from linkloom.operators import density
from tests.support import plain


def test_slow_convergence_writes_few_rows_without_restarting(work, watch, monkeypatch):
    monkeypatch.setattr(density, "ROWS_PER_EXTRA_BURST", 100)
    monkeypatch.setattr(density, "MIN_PARTITION_ROWS", 0)
    monkeypatch.delattr(density, "_unravel")
    edges = {f"R{n}": {f"R{(n + 1) % 200}"} for n in range(200)}
    edges |= {f"C{n}": {f"C{n + 1}"} for n in range(35)} | {"C35": {"R0"}}
    graph = plain.make_indexed_graph(work, edges)
    tracker = watch()
    result_df = density.core_numbers(graph, work)
    assert plain.collect_by_title(result_df, "core_number") == plain.core_numbers(edges)
    assert sum(n_rows < 30 for n_rows in tracker.rows) >= 3
