"""DuckDB common table expressions (CTEs) shared by the other ``_sql`` modules."""

from __future__ import annotations

DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
TITLE = f"regexp_extract_all(value, '<title>({DOT}*?)</title>', 1)[-1]"
BLOCKS = f"regexp_extract_all(coalesce(value, ''), '<text({DOT}*?)</text>', 1)"
TARGETS = rf"""list_transform(
    flatten(list_transform({BLOCKS}, lambda b: regexp_extract_all(b, '\[\[({DOT}*?)\]\]', 1))),
    lambda t: replace(replace(t, '[[', ''), ']]', ''))"""


def query(*parts: str) -> str:
    """Build a query from CTEs followed by the main statement as the last argument."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def trim_trailing_empty(list_expr: str) -> str:
    """Return a SQL expression that removes trailing empty entries from ``list_expr``."""
    non_empty_positions = f"list_transform({list_expr}, lambda s, i: if(s <> '', i, 0))"
    return f"{list_expr}[1:coalesce(list_max({non_empty_positions}), 0)]"


def ranking(
    prefix: str,
    initial_sql: str,
    iterations: int = 10,
    damping: float = 0.85,
    by: str = "",
) -> str:
    """Build PageRank CTEs ``<prefix>_0`` to ``<prefix>_<iterations>`` from ``initial_sql``.

    ``by`` is an optional grouping column for ranking several graphs independently.
    """
    by = f"{by}, " if by else ""
    ctes = [
        f"{prefix}_0 AS MATERIALIZED ({initial_sql})",
        f"""{prefix}_pages AS MATERIALIZED (
            SELECT {by}title, max(links) AS links FROM {prefix}_0 GROUP BY ALL)""",
    ]
    ctes += [f"""{prefix}_{n} AS MATERIALIZED (
            SELECT {by}title, links, coalesce(received, 0) AS mass,
                   (1 - {damping})::DOUBLE + {damping}::DOUBLE * coalesce(received, 0) AS rank
            FROM {prefix}_pages LEFT JOIN (
                SELECT {by}target AS title, sum(share) AS received
                FROM (SELECT {by}unnest(links) AS target, rank / len(links) AS share
                      FROM {prefix}_{n - 1})
                GROUP BY ALL) USING ({by}title))""" for n in range(1, iterations + 1)]
    return ",\n".join(ctes)


def edge_ranking(prefix: str, initial_sql: str, edges_sql: str, by: str = "") -> str:
    """Build weighted PageRank CTEs ``<prefix>_0`` to ``<prefix>_10``.

    ``initial_sql`` selects pages with ``rank`` and ``reset`` columns, and ``edges_sql``
    selects edges with a ``weight`` column.
    """
    by = f"{by}, " if by else ""
    ctes = [
        f"{prefix}_0 AS MATERIALIZED ({initial_sql})",
        f"""{prefix}_edges AS MATERIALIZED (
            SELECT title, target, weight / sum(weight) OVER (PARTITION BY title) AS fraction
            FROM ({edges_sql}) WHERE weight > 0)""",
    ]
    ctes += [f"""{prefix}_{n} AS MATERIALIZED (
            SELECT {by}title, reset + 0.85::DOUBLE * coalesce(received, 0) AS rank
            FROM {prefix}_0 LEFT JOIN (
                SELECT {by}target AS title, sum(rank * fraction) AS received
                FROM {prefix}_edges JOIN {prefix}_{n - 1} USING (title)
                GROUP BY {by}target) USING ({by}title))""" for n in range(1, 11)]
    return ",\n".join(ctes)


def uniform_initial_state(graph: str) -> str:
    """Return a query that initializes each of the N rows in ``graph`` with rank 1/N."""
    return f"SELECT title, links, 1 / count(*) OVER () AS rank FROM {graph}"


def simple_graph(graph: str) -> str:
    """Build the ``titles`` and ``edges`` CTEs that reduce ``graph`` to a simple graph."""
    return f"""titles AS MATERIALIZED (SELECT DISTINCT title FROM {graph}),
        edges AS MATERIALIZED (
            SELECT DISTINCT title, target FROM (SELECT title, unnest(links) AS target FROM {graph})
            WHERE target <> title AND target IN (FROM titles))"""


DUMP = f"""titled AS MATERIALIZED (
        FROM (SELECT line_id, file_name, value, {TITLE} AS title, {BLOCKS} AS blocks,
                     {TARGETS} AS targets FROM dump_lines)
        WHERE title <> ''),
    dump AS MATERIALIZED (
        SELECT line_id, file_name, title, {trim_trailing_empty("targets")} AS links,
               1 / (SELECT count(*) FROM dump_lines WHERE value <> '') AS rank
        FROM titled)"""

RANKED_DUMP = DUMP + ",\n" + ranking("ranked", "SELECT title, links, rank FROM dump")

CLEAN_LINKS = """clean_links AS MATERIALIZED (
    SELECT line_id, title, link_pos, section, label,
           CASE WHEN name = '' THEN title
                WHEN name[1] = 'ß' THEN name
                ELSE upper(name[1]) || name[2:] END AS page
    FROM (SELECT *, split_part(target, '|', 1) AS head,
                 if(contains(target, '|'), target[instr(target, '|') + 1:], NULL) AS label,
                 if(contains(head, '#'), head[instr(head, '#') + 1:], NULL) AS section,
                 trim(regexp_replace(replace(split_part(head, '#', 1), '_', ' '), ' +', ' ', 'g'),
                      ' ') AS name
          FROM (SELECT line_id, title, unnest(targets) AS target,
                       (generate_subscripts(targets, 1) - 1)::INT AS link_pos FROM titled)
          WHERE target <> ''))"""

REDIRECTS = """last_lines AS MATERIALIZED (
        FROM titled QUALIFY line_id = max(line_id) OVER (PARTITION BY title)),
    pointers AS MATERIALIZED (
        SELECT title, arg_min(page, link_pos) AS next FROM clean_links
        WHERE line_id IN (
            SELECT line_id FROM last_lines WHERE regexp_matches(value, '(?i)>#REDIRECT'))
        GROUP BY title),
    chains AS (
        SELECT title, next, [title] AS passed FROM pointers
        UNION ALL
        SELECT c.title, p.next, list_append(passed, p.title)
        FROM chains c JOIN pointers p ON p.title = c.next WHERE NOT list_contains(passed, p.title)),
    redirects AS MATERIALIZED (
        SELECT title,
               CASE WHEN final_title IS NULL THEN 'loop'
                    WHEN final_title IN (SELECT title FROM titled) THEN 'ok'
                    ELSE 'broken' END AS status,
               final_title, hops
        FROM pointers LEFT JOIN (
            SELECT title, next AS final_title, len(passed)::INT AS hops FROM chains
            WHERE next NOT IN (SELECT title FROM pointers)) USING (title))"""

LINK_TABLE = f"""tidy AS MATERIALIZED (
        SELECT title, {trim_trailing_empty("slots")} AS links, start_rank
        FROM (SELECT title, start_rank,
                     list_transform(coalesce(links, []), lambda s: coalesce(s, '')) AS slots
              FROM page_graph)),
    listed AS (FROM tidy WHERE title <> ''),
    scored AS (
        SELECT title, links, start_rank AS rank FROM listed
        WHERE isfinite(start_rank) AND start_rank >= 0),
    merged AS MATERIALIZED (
        SELECT title, max(links) AS links, count(*) AS n_rows FROM listed GROUP BY title)"""

SAVED_GRAPH = rf"""fields AS (
        SELECT line_id, split_part(value, chr(9), 1) AS head,
               regexp_replace(regexp_extract(value, '(?s)\t(.*)', 1),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rest,
               regexp_extract(rest, '^([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?),,,,,', 1) AS number,
               rest[length(number) + 6:] AS tail,
               if(contains(tail, ',,,,,'), [], string_split(tail, '#####')) AS slots,
               CASE WHEN value IS NULL OR head = '' OR rest = '' THEN 'empty'
                    WHEN isfinite(TRY_CAST(number AS DOUBLE)) THEN 'ok'
                    ELSE 'malformed' END AS status
        FROM state_lines),
    saved AS MATERIALIZED (
        SELECT line_id, head AS title, {trim_trailing_empty("slots")} AS links,
               TRY_CAST(number AS DOUBLE) AS rank
        FROM fields WHERE status = 'ok')"""

EDITS = f"""edits AS MATERIALIZED (
    SELECT change_id, title, changed_at, kind = 'delete' AS is_deleted,
           if(kind = 'delete', [], {trim_trailing_empty("targets")}) AS links
    FROM (SELECT DISTINCT change_id, title, changed_at, kind, {TARGETS} AS targets
          FROM page_changes WHERE title <> '' AND kind IN ('put', 'delete')))"""

EDITED_DUMP = f"""{DUMP}, {EDITS},
    base AS MATERIALIZED (SELECT title, max(links) AS links FROM dump GROUP BY title),
    versions AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY title ORDER BY changed_at NULLS FIRST, change_id) AS version_no
        FROM (FROM edits UNION ALL BY NAME SELECT *, false AS is_deleted FROM base)),
    edited AS MATERIALIZED (
        SELECT title, links, change_id FROM versions
        QUALIFY version_no = max(version_no) OVER (PARTITION BY title) AND NOT is_deleted),
    version_links AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT title, version_no, unnest(links) AS target FROM versions)
        WHERE target <> '')"""

SIGHTINGS = """sightings AS MATERIALIZED (
    SELECT DISTINCT * FROM crawl_links WHERE source <> '' AND target <> '')"""
