"""DuckDB SQL equivalents of the ``reports`` queries."""

from linkloom.queries.inputs_sql import CLEAN_LINKS, RANKED_DUMP, query

MEMBERS = """members AS MATERIALIZED (
    SELECT DISTINCT split_part(target, '|', 1) AS category, title
    FROM (SELECT title, unnest(links) AS target FROM dump)
    WHERE starts_with(target, 'Category:'))"""

RANK_HISTORY = "history AS MATERIALIZED ({})".format(
    " UNION ALL ".join(
        f"SELECT {n} AS done, title, links, rank FROM ranked_{n}" for n in range(11)
    )
)

RANK_MASS_AUDIT = query(
    RANKED_DUMP,
    RANK_HISTORY,
    """fates AS (
        SELECT done + 1 AS round_no, share,
               CASE WHEN target = '' THEN 'empty'
                    WHEN target IN (SELECT title FROM dump) THEN 'page' ELSE 'missing' END AS fate
        FROM (SELECT done, unnest(links) AS target, rank / len(links) AS share FROM history)
        UNION ALL
        SELECT done + 1, rank, 'linkless' FROM history WHERE len(links) = 0)""",
    """sent AS (
        SELECT round_no,
               sum(if(fate = 'page', share, 0)) AS delivered,
               sum(if(fate = 'missing', share, 0)) AS lost_missing,
               sum(if(fate = 'empty', share, 0)) AS lost_empty,
               sum(if(fate = 'linkless', share, 0)) AS lost_linkless
        FROM fates GROUP BY round_no)""",
    """outcome AS (
        SELECT a.done AS round_no, sum(a.rank) AS total_rank,
               max(abs(a.rank - b.rank)) AS max_change
        FROM history a LEFT JOIN (FROM history WHERE done > 0) b
            ON a.title = b.title AND b.done = a.done - 1
        GROUP BY a.done)""",
    "SELECT * FROM sent JOIN outcome USING (round_no)",
)

RANK_SOURCES = query(
    RANKED_DUMP,
    """gifts AS (
        SELECT target AS title, sender, 0.85::DOUBLE * any_value(share) * count(*) AS gift
        FROM (SELECT title AS sender, unnest(links) AS target, rank / len(links) AS share
              FROM ranked_9)
        GROUP BY target, sender)""",
    """SELECT title,
              (row_number() OVER (
                  PARTITION BY title ORDER BY round(gift * 2 ** 36) DESC, sender))::INT AS place,
              sender, gift, gift / rank AS portion, count(*) OVER (PARTITION BY title) AS n_senders
       FROM gifts JOIN ranked_10 USING (title) QUALIFY place <= 3""",
)

WANTED_PAGES = query(
    RANKED_DUMP,
    """lost AS (
        SELECT target, sum(share) AS mass
        FROM (SELECT unnest(links) AS target, rank / len(links) AS share FROM ranked_9)
        GROUP BY target)""",
    """SELECT target, count(*) AS n_links, count(DISTINCT title) AS n_referrers,
              coalesce(any_value(mass), 0) AS lost_rank
       FROM (SELECT title, unnest(links) AS target FROM dump) LEFT JOIN lost USING (target)
       WHERE target <> '' AND target NOT IN (SELECT title FROM dump) GROUP BY target""",
)

NAMESPACE_RANK_SHARE = query(
    RANKED_DUMP,
    """spaces AS (
        SELECT coalesce(nullif(regexp_extract(title, '^(Category|File|Project|Talk|Template):', 1),
                               ''), 'Main') AS namespace,
               count(*) AS n_pages, sum(rank) AS total_rank, max(rank) AS max_rank
        FROM ranked_10 GROUP BY ALL)""",
    """SELECT *, n_pages / sum(n_pages) OVER () AS page_share,
              total_rank / sum(total_rank) OVER () AS rank_share FROM spaces""",
)

RANK_CONCENTRATION = query(
    RANKED_DUMP,
    """placed AS (
        SELECT rank, rank / sum(rank) OVER () AS share,
               ((row_number() OVER (ORDER BY rank DESC) - 1) * 100 // count(*) OVER () + 1)::INT
                   AS bucket
        FROM ranked_10)""",
    """SELECT bucket, count(*) AS n_pages, min(rank) AS min_rank, max(rank) AS max_rank,
              sum(share) AS rank_share, sum(sum(share)) OVER (ORDER BY bucket) AS cumulative_share
       FROM placed GROUP BY bucket""",
)

ANCHOR_TEXT_INDEX = query(
    RANKED_DUMP,
    CLEAN_LINKS,
    """uses AS (
        SELECT page, trim(label, ' ') AS anchor, title, count(*) AS n FROM clean_links
        WHERE trim(label, ' ') <> '' AND page IN (SELECT title FROM dump) GROUP BY ALL)""",
    """SELECT page, anchor, sum(n)::BIGINT AS n_links, count(*) AS n_referrers,
              sum(rank) AS referrer_rank,
              sum(n) / sum(sum(n)) OVER (PARTITION BY anchor) AS anchor_share
       FROM uses JOIN ranked_10 USING (title) GROUP BY page, anchor""",
)

TOP_PAGES_PER_CATEGORY = query(
    RANKED_DUMP,
    MEMBERS,
    """SELECT category,
              (row_number() OVER (
                  PARTITION BY category ORDER BY round(rank * 2 ** 36) DESC, title))::INT AS place,
              title, rank, count(*) OVER (PARTITION BY category) AS n_members
       FROM members JOIN ranked_10 USING (title) QUALIFY place <= 10""",
)

CATEGORY_TREE_RANK = query(
    RANKED_DUMP,
    MEMBERS,
    """under(category, title, steps) USING KEY (category, title) AS (
        SELECT category, title, 1 FROM members
        UNION ALL
        SELECT DISTINCT u.category, m.title, u.steps + 1
        FROM under u JOIN members m ON m.category = u.title
        WHERE NOT EXISTS (
            FROM recurring.under k WHERE k.category = u.category AND k.title = m.title))""",
    """SELECT category, count(*) FILTER (steps = 1) AS n_members, count(*) AS n_under,
              sum(rank) AS total_rank, max(steps) AS depth
       FROM under JOIN ranked_10 USING (title) GROUP BY category""",
)
