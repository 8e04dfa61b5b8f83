"""DuckDB SQL equivalents of the ``exchange`` queries."""

from linkloom.queries.inputs_sql import LINK_TABLE, SAVED_GRAPH, query

READ_GRAPH_TEXT = query(
    SAVED_GRAPH,
    "SELECT line_id, status, title, links, rank FROM fields LEFT JOIN saved USING (line_id)",
)

WRITE_GRAPH_TEXT = query(
    LINK_TABLE,
    r"""checked AS (
        SELECT *, coalesce(
            title <> '' AND NOT regexp_matches(title, '[\t\r\n]')
            AND isfinite(start_rank) AND start_rank >= 0
            AND len(list_filter(links, lambda s: regexp_matches(s, '[\r\n]|#####|,,,,,|#$'))) = 0,
            false) AS fits
        FROM tidy)""",
    """SELECT title, if(fits, 'written', 'rejected') AS status, if(fits, start_rank, NULL) AS rank,
              if(fits, array_to_string(list_append(links, ''), '#####'), NULL) AS link_text
       FROM checked""",
)

WRITE_GRAPH = query(LINK_TABLE, "SELECT * FROM scored")

WRITE_RANKING = r"""
    SELECT row_number() OVER (ORDER BY start_rank DESC, title) AS position, title,
           start_rank AS rank
    FROM page_graph
    WHERE isfinite(start_rank) AND title <> '' AND NOT regexp_matches(title, '[\t\r\n]')"""
