"""DuckDB SQL equivalents of the ``ranking`` queries."""

from linkloom.queries.inputs_sql import (
    CLEAN_LINKS,
    DUMP,
    LINK_TABLE,
    RANKED_DUMP,
    REDIRECTS,
    SAVED_GRAPH,
    uniform_initial_state,
    query,
    ranking,
)

SHARES = """shares AS (
        FROM (SELECT title, (generate_subscripts(links, 1) - 1)::INT AS link_pos,
                     unnest(links) AS target, rank / len(links) AS share FROM scored)
        WHERE target <> ''),
    received AS (
        SELECT title, links,
               (SELECT coalesce(sum(share), 0) FROM shares WHERE target = m.title) AS mass
        FROM merged m)"""

TOP_RANKS = query(
    RANKED_DUMP,
    """SELECT title, rank, (row_number() OVER (ORDER BY rank DESC, title))::INT AS position
       FROM ranked_10 QUALIFY position <= 100""",
)

PAGERANK = query(RANKED_DUMP, "SELECT title, links, rank FROM ranked_10")

PAGERANK_STEP = query(RANKED_DUMP, "SELECT title, links, mass, rank FROM ranked_1")

RANK_GRAPH_TABLE = query(
    LINK_TABLE,
    ranking(
        "ranked",
        """SELECT title, links,
                  if(isfinite(start_rank) AND start_rank >= 0, start_rank, 1 / count(*) OVER ())
                      AS rank
           FROM listed""",
    ),
    "SELECT title, rank FROM ranked_10",
)

RANK_RESOLVED_LINKS = query(
    DUMP,
    CLEAN_LINKS,
    REDIRECTS,
    "real_pages AS (SELECT line_id, title FROM last_lines ANTI JOIN redirects USING (title))",
    """meant AS (
        SELECT line_id, if(r.title IS NULL, page, final_title) AS target
        FROM clean_links LEFT JOIN redirects r ON r.title = page)""",
    """resolved AS (
        SELECT title, coalesce(links, []) AS links
        FROM real_pages LEFT JOIN (
            SELECT line_id, list(target) AS links FROM meant
            WHERE target IN (SELECT title FROM real_pages) GROUP BY line_id) USING (line_id))""",
    ranking("ranked", uniform_initial_state("resolved")),
    "SELECT title, len(links)::INT AS out_degree, rank FROM ranked_10",
)

MERGE_DUPLICATE_PAGES = query(LINK_TABLE, "SELECT * FROM merged")

OUT_DEGREES = query(
    LINK_TABLE, "SELECT title, len(links)::INT AS out_degree FROM listed"
)

RANK_CONTRIBUTIONS = query(LINK_TABLE, SHARES, "SELECT * FROM shares")

INBOUND_MASS = query(
    LINK_TABLE,
    SHARES,
    """SELECT target, count(*) AS n_links, sum(share) AS mass,
              target IN (SELECT title FROM merged) AS is_page FROM shares GROUP BY target""",
)

ATTACH_MASS = query(LINK_TABLE, SHARES, "SELECT * FROM received")

DAMP_RANKS = query(
    LINK_TABLE,
    SHARES,
    "SELECT title, mass, 0.15::DOUBLE + 0.85::DOUBLE * mass AS rank FROM received",
)

PROJECT_RANKS = query(SAVED_GRAPH, "SELECT title, rank FROM saved")

SORT_RANKS = query(
    SAVED_GRAPH, "SELECT title, rank FROM saved ORDER BY rank DESC, title"
)
