"""DuckDB reference SQL for the queries in ``changes``."""

from linkloom.queries.inputs_sql import (
    EDITED_DUMP,
    uniform_initial_state,
    query,
    ranking,
)

APPLY_PAGE_CHANGES = query(EDITED_DUMP, "SELECT * FROM edited")

LINK_HISTORY = query(
    EDITED_DUMP,
    """runs AS (
        SELECT title, target, min(version_no) AS first_no, max(version_no) + 1 AS next_no
        FROM (SELECT *, version_no - row_number() OVER (
                  PARTITION BY title, target ORDER BY version_no) AS run FROM version_links)
        GROUP BY title, target, run)""",
    """SELECT r.title, target,
              (row_number() OVER (
                  PARTITION BY r.title, target ORDER BY first_no))::INT AS period_no,
              a.changed_at AS valid_from, b.changed_at AS valid_to
       FROM runs r JOIN versions a ON a.title = r.title AND a.version_no = first_no
       LEFT JOIN versions b ON b.title = r.title AND b.version_no = next_no""",
)

RANK_MOVERS = query(
    EDITED_DUMP,
    ranking("earlier", uniform_initial_state("base")),
    ranking("later", uniform_initial_state("edited")),
    """SELECT title,
              CASE WHEN e.rank IS NULL THEN 'added' WHEN l.rank IS NULL THEN 'removed'
                   ELSE 'kept' END AS status,
              e.rank AS old_rank, l.rank AS new_rank, l.rank / e.rank AS ratio
       FROM earlier_10 e FULL JOIN later_10 l USING (title)""",
)

WEEKLY_RANK_SNAPSHOTS = query(
    EDITED_DUMP,
    """weeks AS (
        SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start
        FROM edits)""",
    """graphs AS (
        SELECT week_start, title, links FROM weeks JOIN versions
            ON changed_at IS NULL OR make_timestamp(epoch_us(changed_at)) < week_start + 7
        QUALIFY version_no = max(version_no) OVER (PARTITION BY week_start, title)
            AND NOT is_deleted)""",
    ranking(
        "ranked",
        "SELECT *, 1 / count(*) OVER (PARTITION BY week_start) AS rank FROM graphs",
        by="week_start",
    ),
    "SELECT week_start, title, rank FROM ranked_10",
)
