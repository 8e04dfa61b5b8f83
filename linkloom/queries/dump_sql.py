"""DuckDB reference SQL for the queries in ``dump``."""

from linkloom.queries.inputs_sql import (
    CLEAN_LINKS,
    DUMP,
    REDIRECTS,
    query,
    simple_graph,
)

NONEMPTY_LINES = "SELECT line_id, value FROM dump_lines WHERE value <> ''"

COUNT_PAGES = """
    SELECT count(*) AS n_pages, 1 / greatest(count(*), 1) AS start_rank
    FROM dump_lines WHERE value <> ''"""

EXTRACT_TITLES = query(DUMP, "SELECT line_id, title FROM titled")

EXTRACT_TEXT_BLOCKS = query(
    DUMP,
    """SELECT line_id, title, (generate_subscripts(blocks, 1) - 1)::INT AS block_pos,
              unnest(blocks) AS block FROM titled""",
)

EXTRACT_LINKS = query(
    DUMP,
    """SELECT line_id, title, (generate_subscripts(targets, 1) - 1)::INT AS link_pos,
              unnest(targets) AS target FROM titled""",
)

BUILD_LINK_GRAPH = query(
    DUMP, "SELECT line_id, title, links, len(links)::INT AS out_degree, rank FROM dump"
)

INIT_RANKS = query(DUMP, "SELECT line_id, title, rank FROM dump")

VALIDATE_DUMP = query(
    DUMP,
    r"""classified AS (
        SELECT l.*,
               CASE WHEN coalesce(l.value, '') = '' THEN 'empty'
                    WHEN regexp_full_match(l.value, '[\x00-\x20]+') THEN 'blank'
                    WHEN title IS NULL THEN 'untitled'
                    WHEN len(blocks) = 0 THEN 'no_text'
                    WHEN line_id > min(line_id) OVER (PARTITION BY title) THEN 'repeated_title'
                    ELSE 'ok' END AS status
        FROM dump_lines l LEFT JOIN titled USING (line_id))""",
    """SELECT file_name, status, count(*) AS n_lines,
              sum(coalesce(strlen(value), 0))::BIGINT AS n_bytes, min(line_id) AS first_line_id
       FROM classified GROUP BY ALL""",
)

JOIN_SPLIT_PAGES = query(
    """opened AS (
        SELECT line_id, file_name, coalesce(value, '') AS line,
               max(if(contains(value, '<page>'), line_id, NULL))
                   OVER (PARTITION BY file_name ORDER BY line_id) AS record
        FROM dump_lines)""",
    """closed AS (
        SELECT *, min(if(contains(line, '</page>'), line_id, NULL))
                      OVER (PARTITION BY record) AS last_line
        FROM opened WHERE record IS NOT NULL)""",
    """SELECT record AS line_id, file_name, count(*) AS n_lines, last_line IS NOT NULL AS complete,
              string_agg(line, ' ' ORDER BY c.line_id) AS value
       FROM closed c WHERE last_line IS NULL OR c.line_id <= last_line
       GROUP BY record, file_name, last_line""",
)

CLEAN_LINK_TARGETS = query(
    DUMP,
    CLEAN_LINKS,
    """SELECT line_id, link_pos, page, section, label,
              page IN (SELECT title FROM titled) AS page_exists FROM clean_links""",
)

RESOLVE_REDIRECTS = query(DUMP, CLEAN_LINKS, REDIRECTS, "SELECT * FROM redirects")

PAGE_DEGREES = query(
    DUMP,
    simple_graph("dump"),
    """missing AS (
        SELECT DISTINCT * FROM (SELECT title, unnest(links) AS target FROM dump)
        WHERE target <> '' AND target NOT IN (FROM titles))""",
    """SELECT *, in_pages = 0 AS is_orphan, out_pages = 0 AS is_dead_end
       FROM (SELECT title,
                    (SELECT count(*) FROM edges e WHERE e.title = t.title) AS out_pages,
                    (SELECT count(*) FROM edges e WHERE e.target = t.title) AS in_pages,
                    (SELECT count(*) FROM missing m WHERE m.title = t.title) AS missing_targets
             FROM titles t)""",
)

BACKLINK_INDEX = query(
    DUMP,
    """numbered AS (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY title) - 1 AS n,
               count(*) OVER (PARTITION BY target) AS n_referrers
        FROM (SELECT DISTINCT * FROM (SELECT title, unnest(links) AS target FROM dump))
        WHERE target <> '')""",
    """SELECT target, (n // 500 + 1)::INT AS chunk_no, list(title ORDER BY title) AS referrers,
              n_referrers FROM numbered GROUP BY ALL""",
)
