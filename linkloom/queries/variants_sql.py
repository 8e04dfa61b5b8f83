"""DuckDB SQL equivalents of the ``variants`` queries."""

from linkloom.queries.inputs_sql import (
    DUMP,
    LINK_TABLE,
    edge_ranking,
    uniform_initial_state,
    query,
    ranking,
    simple_graph,
)

DAMPING_PERCENTS = (50, 70, 85, 95)
UNIT_WEIGHT_EDGES = "SELECT *, 1 AS weight FROM edges"

RANK_NORMALIZED = query(
    LINK_TABLE,
    f"ranked_0 AS MATERIALIZED ({uniform_initial_state('merged')})",
    *(f"""sent_{n} AS MATERIALIZED (
            SELECT target AS title, sum(share) AS received
            FROM (SELECT unnest(if(len(links) = 0, [''], links)) AS target,
                         rank / greatest(len(links), 1) AS share FROM ranked_{n - 1})
            GROUP BY target),
        leak_{n} AS (
            SELECT coalesce(sum(received), 0) FROM sent_{n} ANTI JOIN merged USING (title)),
        ranked_{n} AS MATERIALIZED (
            SELECT title, links,
                   0.85::DOUBLE * coalesce(received, 0)
                   + (0.15::DOUBLE + 0.85::DOUBLE * (FROM leak_{n})) / count(*) OVER () AS rank
            FROM merged LEFT JOIN sent_{n} USING (title))""" for n in range(1, 11)),
    "SELECT title, rank FROM ranked_10",
)

DAMPING_SWEEP = query(
    LINK_TABLE,
    *(
        ranking(f"at{pct}", uniform_initial_state("merged"), damping=pct / 100)
        for pct in DAMPING_PERCENTS
    ),
    " UNION ALL ".join(
        f"""SELECT title, {pct} AS damping_pct, a.rank, a.rank / b.rank AS ratio
            FROM at{pct}_10 a JOIN at85_10 b USING (title)"""
        for pct in DAMPING_PERCENTS
    ),
)

RANK_BY_TOPIC = query(
    DUMP,
    simple_graph("dump"),
    """topics AS (
        SELECT topic, list(DISTINCT title) AS starts FROM trusted_pages
        WHERE topic IS NOT NULL AND title IN (FROM titles) GROUP BY topic)""",
    edge_ranking(
        "ranked",
        """SELECT topic, title, list_contains(starts, title)::INT / len(starts) AS rank,
                  0.15::DOUBLE * rank AS reset
           FROM (SELECT *, unnest((SELECT list(title) FROM titles)) AS title FROM topics)""",
        UNIT_WEIGHT_EDGES,
        by="topic",
    ),
    "SELECT topic, title, rank FROM ranked_10 WHERE rank > 0",
)

SPAM_MASS = query(
    DUMP,
    simple_graph("dump"),
    """vetted AS (
        SELECT title, title IN (
            SELECT title FROM trusted_pages
            UNION
            SELECT title FROM page_labels WHERE is_spam IS NOT NULL
            GROUP BY title HAVING NOT arg_max(is_spam, label_id)) AS is_trusted
        FROM titles)""",
    edge_ranking(
        "whole",
        "SELECT title, 0.15::DOUBLE AS rank, rank AS reset FROM vetted",
        UNIT_WEIGHT_EDGES,
    ),
    edge_ranking(
        "unvetted",
        "SELECT title, if(is_trusted, 0, 0.15::DOUBLE) AS rank, rank AS reset FROM vetted",
        UNIT_WEIGHT_EDGES,
    ),
    """SELECT title, is_trusted, w.rank, u.rank AS untrusted_rank, u.rank / w.rank AS spam_mass
       FROM vetted JOIN whole_10 w USING (title) JOIN unvetted_10 u USING (title)""",
)

HUBS_AND_AUTHORITIES = query(
    LINK_TABLE,
    simple_graph("listed"),
    "hubs_0 AS (SELECT title, 1::DOUBLE AS hub FROM titles)",
    *(
        f"""authorities_{n} AS MATERIALIZED (
            SELECT target, sum(hub) / sum(sum(hub)) OVER () AS authority
            FROM edges JOIN hubs_{n - 1} USING (title) GROUP BY target),
        hubs_{n} AS MATERIALIZED (
            SELECT title, sum(authority) / sum(sum(authority)) OVER () AS hub
            FROM edges JOIN authorities_{n} USING (target) GROUP BY title)"""
        for n in range(1, 11)
    ),
    """SELECT title, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
       FROM titles LEFT JOIN hubs_10 USING (title) LEFT JOIN authorities_10 ON target = title""",
)
