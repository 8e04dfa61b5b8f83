"""Brute-force DuckDB SQL equivalents of the ``structure`` queries, intended for small graphs."""

from linkloom.queries.inputs_sql import DUMP, LINK_TABLE, query, simple_graph

EDGES = f"""{LINK_TABLE}, {simple_graph("listed")},
    neighbours AS MATERIALIZED (FROM edges UNION SELECT target, title FROM edges)"""

SLOTS = """slots AS MATERIALIZED (
    SELECT title, unnest(links) AS target, generate_subscripts(links, 1) AS link_pos FROM merged)"""

STRONG_COMPONENT_CTES = """reach AS (
        SELECT title, title AS target FROM titles
        UNION
        SELECT r.title, e.target FROM reach r JOIN edges e ON e.title = r.target),
    strong AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY component) AS n_pages
        FROM (SELECT a.title, min(a.target) AS component
              FROM reach a JOIN reach b ON a.title = b.target AND a.target = b.title
              GROUP BY a.title))"""

WEAK_COMPONENT_CTES = """joined AS (
        SELECT title, title AS origin FROM titles t
        WHERE NOT EXISTS (FROM neighbours n WHERE n.title = t.title AND n.target < t.title)
        UNION
        SELECT target, origin FROM joined JOIN neighbours USING (title)),
    weak AS MATERIALIZED (SELECT title, min(origin) AS component FROM joined GROUP BY title)"""

DEGREE_DISTRIBUTION = query(
    LINK_TABLE,
    SLOTS,
    """degrees AS (
        SELECT 'out' AS direction, len(links) AS degree FROM merged
        UNION ALL
        SELECT 'in', (SELECT count(*) FROM slots WHERE target = m.title) FROM merged m)""",
    """SELECT direction, degree, count(*) AS n_pages,
              sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
                  / (SELECT count(*) FROM merged) AS share_at_least
       FROM degrees GROUP BY direction, degree""",
)

ENCODE_GRAPH_IDS = query(
    LINK_TABLE,
    SLOTS,
    "numbers AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS page_no FROM merged)",
    """SELECT title, page_no, coalesce(link_nos, []) AS link_nos
       FROM numbers LEFT JOIN (
           SELECT s.title, list(coalesce(page_no, -1) ORDER BY link_pos) AS link_nos
           FROM slots s LEFT JOIN numbers n ON n.title = target GROUP BY s.title) USING (title)""",
)

MUTUAL_LINKS = query(
    LINK_TABLE,
    SLOTS,
    "counted AS (SELECT title, target, count(*) AS n FROM slots GROUP BY ALL)",
    """SELECT a.title AS title_a, b.title AS title_b, a.n AS links_ab, b.n AS links_ba
       FROM counted a JOIN counted b ON a.target = b.title AND b.target = a.title
       WHERE a.title < b.title""",
)

COCITED_PAGES = query(
    EDGES,
    "cited AS (SELECT *, count(*) OVER (PARTITION BY target) AS n FROM edges)",
    """SELECT a.target AS title, b.target AS related,
              (row_number() OVER (PARTITION BY a.target ORDER BY count(*) DESC, b.target))::INT
                  AS place,
              count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS similarity
       FROM cited a JOIN cited b ON a.title = b.title AND a.target <> b.target
       GROUP BY a.target, b.target, a.n, b.n HAVING count(*) >= 2 QUALIFY place <= 10""",
)

SIMILAR_LINK_LISTS = query(
    EDGES,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY title) AS n FROM edges QUALIFY n >= 5)",
    """SELECT a.title AS title_a, b.title AS title_b, count(*) AS n_shared,
              count(*) / (a.n + b.n - count(*)) AS similarity
       FROM sized a JOIN sized b ON a.target = b.target AND a.title < b.title
       GROUP BY a.title, b.title, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))""",
)

TRIANGLE_CLUSTERING = query(
    EDGES,
    """triangles AS (
        SELECT a.title, count(*) AS n
        FROM neighbours a JOIN neighbours b ON a.title = b.title AND a.target < b.target
        JOIN neighbours c ON c.title = a.target AND c.target = b.target GROUP BY a.title)""",
    """SELECT *, if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
       FROM (SELECT title, (SELECT count(*) FROM neighbours e WHERE e.title = t.title) AS degree,
                    coalesce(n, 0) AS n_triangles
             FROM titles t LEFT JOIN triangles USING (title))""",
)

WEAK_COMPONENTS = query(
    EDGES,
    WEAK_COMPONENT_CTES,
    "SELECT *, count(*) OVER (PARTITION BY component) AS n_pages FROM weak",
)

STRONG_COMPONENTS = query(
    EDGES,
    STRONG_COMPONENT_CTES,
    """SELECT *, n_pages > 1 AND n_pages = (SELECT count(*) FROM reach r WHERE r.title = s.title)
                     AS is_trap
       FROM strong s""",
)

BOW_TIE_REGIONS = query(
    EDGES,
    STRONG_COMPONENT_CTES,
    WEAK_COMPONENT_CTES,
    "core AS (SELECT component FROM strong ORDER BY n_pages DESC, component LIMIT 1)",
    """SELECT title,
              CASE WHEN s.component = (FROM core) THEN 'core'
                   WHEN title IN (SELECT title FROM reach WHERE target = (FROM core)) THEN 'in'
                   WHEN title IN (SELECT target FROM reach WHERE title = (FROM core)) THEN 'out'
                   WHEN w.component = (SELECT component FROM weak WHERE title = (FROM core))
                       THEN 'attached'
                   ELSE 'island' END AS region
       FROM strong s JOIN weak w USING (title)""",
)

CLICK_DEPTH = query(
    DUMP,
    simple_graph("dump"),
    """reached(title, depth, via) USING KEY (title) AS (
        SELECT title, 0, NULL::VARCHAR FROM titles WHERE title IN (SELECT title FROM trusted_pages)
        UNION ALL
        SELECT target, min(depth) + 1, min(title) FROM reached JOIN edges USING (title)
        WHERE target NOT IN (SELECT title FROM recurring.reached) GROUP BY target)""",
    "SELECT title, depth, via FROM titles LEFT JOIN reached USING (title)",
)
