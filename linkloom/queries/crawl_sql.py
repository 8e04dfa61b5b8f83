"""DuckDB reference SQL for the queries in ``crawl``."""

from string import ascii_lowercase, ascii_uppercase

from linkloom.queries.inputs_sql import SIGHTINGS, edge_ranking, query

LATEST_LINKS = f"""{SIGHTINGS},
    latest AS MATERIALIZED (
        SELECT source AS title, target, greatest(coalesce(weight, 0), 0) AS weight FROM sightings
        QUALIFY seen_at = max(seen_at) OVER (PARTITION BY source)),
    crawled AS MATERIALIZED (SELECT title FROM latest UNION SELECT target FROM latest)"""

INITIAL_RANKS_TEMPLATE = (
    "SELECT title, 1 / count(*) OVER () AS rank, 0.15::DOUBLE AS reset FROM {}"
)
SITE_EXPR_TEMPLATE = (
    f"translate(split_part({{}}, '/', 1), '{ascii_uppercase}', '{ascii_lowercase}')"
)

RANK_EDGE_LIST = query(
    LATEST_LINKS,
    edge_ranking(
        "ranked",
        INITIAL_RANKS_TEMPLATE.format("crawled"),
        "SELECT * REPLACE (1 AS weight) FROM latest",
    ),
    """SELECT title AS page, (SELECT count(*) FROM latest l WHERE l.title = r.title) AS out_degree,
              rank FROM ranked_10 r""",
)

RANK_WEIGHTED = query(
    LATEST_LINKS,
    edge_ranking("ranked", INITIAL_RANKS_TEMPLATE.format("crawled"), "FROM latest"),
    """SELECT title AS page,
              (SELECT coalesce(sum(weight), 0) FROM latest l WHERE l.title = r.title)::BIGINT
                  AS out_weight,
              rank FROM ranked_10 r""",
)

RANK_SITES = query(
    LATEST_LINKS,
    f"""sites AS (
        SELECT site AS title, count(*) AS n_pages
        FROM (SELECT {SITE_EXPR_TEMPLATE.format("title")} AS site FROM crawled) GROUP BY site)""",
    f"""crossing AS (
        FROM (SELECT {SITE_EXPR_TEMPLATE.format("title")} AS title, {SITE_EXPR_TEMPLATE.format("target")} AS target, 1 AS weight
              FROM latest)
        WHERE title <> target)""",
    edge_ranking("ranked", INITIAL_RANKS_TEMPLATE.format("sites"), "FROM crossing"),
    """SELECT title AS site, n_pages,
              (SELECT count(*) FROM crossing c WHERE c.title = s.title) AS out_links,
              (SELECT count(*) FROM crossing c WHERE c.target = s.title) AS in_links, rank
       FROM sites s JOIN ranked_10 USING (title)""",
)
