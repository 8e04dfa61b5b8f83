"""Monte Carlo estimates of converged ranks (Avrachenkov, Litvak, Nemirovsky and Osipova, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, size, try_divide, when

from linkloom.functions.numbers import uniform_hash
from linkloom.operators.flow import DAMPING, RESET
from linkloom.operators.rank import merged_pages
from linkloom.operators.settling import explode_self_and_links
from linkloom.operators.traversal import repeat_while_active
from linkloom.runtime.workspace import Workspace

WALKS_PER_PAGE = 32


def random_walk_rank(
    graph: DataFrame,
    work: Workspace,
    walks_per_page: int = WALKS_PER_PAGE,
    seed: int = 0,
) -> DataFrame:
    """Compute each page's ``approx_rank`` from the visit counts of random walks run to completion.

    A walk continues with probability DAMPING along a uniformly chosen link slot. Walks on the same
    page are aggregated into a count and assigned to slots by systematic sampling (evenly spaced
    draws from one random offset). This preserves the transition probabilities, reduces variance
    and needs only one row per page, even at a hub.
    """
    walkers = col("walkers")
    slot = col("slot")
    title = col("title")
    # The visit count increases with every arrival, so a page never reuses an offset.
    sampling_cols = {
        "offset": uniform_hash(lit(seed), title, col("visits")),
        "per_slot": try_divide(walkers * DAMPING, size("links")),
    }
    # Slot 0 preserves the page's visit count for the next step.
    slots = explode_self_and_links(walkers > 0)
    upper, lower = (
        floor(n * col("per_slot") + col("offset")) for n in (slot, slot - 1)
    )
    n_moved = when(slot > 0, upper - lower).otherwise(0)
    n_arrivals = F.sum(n_moved)
    visits = n_arrivals + F.max(when(slot == 0, col("visits")))
    aggs = (
        n_arrivals.alias("walkers"),
        visits.alias("visits"),
        (n_arrivals > 0).alias("active"),
    )
    is_slot_used = (slot == 0) | (n_moved > 0)

    with merged_pages(graph, work) as pages:

        def advance_walks(state: DataFrame) -> DataFrame:
            moves = (
                pages.join(state)
                .withColumns(sampling_cols)
                .select(slots, "visits", *sampling_cols)
            )
            return moves.filter(is_slot_used).groupBy("title").agg(*aggs)

        n_walks = lit(walks_per_page).cast("long")
        initial_state = pages.rows.select(
            title, n_walks.alias("walkers"), n_walks.alias("visits")
        )
        result = repeat_while_active(initial_state, advance_walks, work)
    return result.select(
        title, (col("visits") / walks_per_page * RESET).alias("approx_rank")
    )
