"""Test helpers and pure-Python reference algorithms for small in-memory graphs."""

import random
from collections import Counter, defaultdict, deque

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.edges import build_simple_graph
from linkloom.queries import inputs_sql
from tests.support.compare import run_sql


def make_link_graph(spark, links_by_title):
    """Build a graph DataFrame from a dictionary of link lists."""
    rows = [(title, list(links)) for title, links in links_by_title.items()]
    return frame(spark, rows, "title STRING, links ARRAY<STRING>")


def frame(spark, rows, schema):
    """Create a JVM-backed DataFrame, so that scanning it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_indexed_graph(workspace, edges, **options):
    """Build the library's simple graph from a dictionary of adjacency sets."""
    return build_simple_graph(
        make_link_graph(workspace.spark, edges), workspace, **options
    )


def collect_by_title(df, *columns):
    """Map each title to a column value, or a tuple for several columns. Titles must be unique."""
    rows = df.select("title", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_link_lists(data_dir):
    """Read each title's merged link list from the link table in ``data_dir``."""
    rows = run_sql(inputs_sql.query(inputs_sql.LINK_TABLE, "FROM merged"), data_dir)
    return {row["title"]: row["links"] for row in rows}


def read_edges(data_dir):
    """Read the link table as adjacency sets, dropping self-loops and unknown targets."""
    rows = run_sql(inputs_sql.query(inputs_sql.LINK_TABLE, "FROM listed"), data_dir)
    edges = {row["title"]: set() for row in rows}
    for row in rows:
        edges[row["title"]].update(
            t for t in row["links"] if t in edges and t != row["title"]
        )
    return edges


def generate_random_edges(n_pages, n_edges, seed):
    """Generate the adjacency sets of a random simple directed graph."""
    rng = random.Random(seed)
    edges = {f"P{n}": set() for n in range(n_pages)}
    for _ in range(n_edges):
        source, target = rng.sample(sorted(edges), 2)
        edges[source].add(target)
    return edges


def to_undirected(edges):
    """Return adjacency sets that contain every edge in both directions."""
    undirected = {title: set(targets) for title, targets in edges.items()}
    for title, targets in edges.items():
        for target in targets:
            undirected[target].add(title)
    return undirected


def shortest_path_lengths(edges, *sources):
    """Return each reachable page's distance from its nearest source, in BFS order."""
    distances = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        title = queue.popleft()
        for target in edges[title]:
            if target not in distances:
                distances[target] = distances[title] + 1
                queue.append(target)
    return distances


def strongly_connected_components(edges):
    """Map each page to the set of pages in its strongly connected component."""
    reachable = {title: shortest_path_lengths(edges, title) for title in edges}
    return {
        title: {other for other in reachable[title] if title in reachable[other]}
        for title in edges
    }


def ranks(rows, iterations, damping=0.85, reset=0.15):
    """Run PageRank on (title, links, rank) rows for a fixed number of iterations."""
    links_by_title = {}
    for title, links, _ in rows:
        links_by_title[title] = max(links, links_by_title.get(title, []))
    for _ in range(iterations):
        contributions = Counter()
        for _, links, rank in rows:
            for target in links:
                contributions[target] += rank / len(links)
        rows = [
            (title, links, reset + damping * contributions[title])
            for title, links in links_by_title.items()
        ]
    return {title: rank for title, _, rank in rows}


def settled_ranks(links_by_title):
    """Approximate the converged PageRank scores by running 150 iterations."""
    return ranks([(title, links, 1.0) for title, links in links_by_title.items()], 150)


def core_numbers(edges):
    """Compute each page's k-core number by repeatedly removing the lowest-degree pages."""
    remaining, cores, k = to_undirected(edges), {}, 0
    while remaining:
        low_degree_titles = [
            title for title, neighbours in remaining.items() if len(neighbours) <= k
        ]
        k += not low_degree_titles
        for title in low_degree_titles:
            cores[title] = k
            for neighbour in remaining.pop(title):
                remaining[neighbour].discard(title)
    return cores


def betweenness(edges):
    """Compute each page's unnormalized betweenness centrality by brute force."""
    distances, path_counts = {}, {}
    for source in edges:
        distances[source], path_counts[source] = shortest_path_lengths(
            edges, source
        ), defaultdict(int, {source: 1})
        for title, distance in distances[source].items():
            for target in edges[title]:
                if distances[source][target] == distance + 1:
                    path_counts[source][target] += path_counts[source][title]
    return {
        via: sum(
            path_counts[source][via]
            * path_counts[via][target]
            / path_counts[source][target]
            for source in edges
            if source != via and via in distances[source]
            for target, remaining_hops in distances[via].items()
            if remaining_hops
            and distances[source][via] + remaining_hops == distances[source][target]
        )
        for via in edges
    }


def brandes_betweenness(edges):
    """Return ``betweenness`` scores and the reachable pair count. Scales to thousands of pages."""
    centrality, n_pairs = Counter(), 0
    for source in edges:
        distances = shortest_path_lengths(edges, source)
        dag_edges = [
            (u, v)
            for u in distances
            for v in edges[u]
            if distances[v] == distances[u] + 1
        ]
        path_counts = Counter({source: 1})
        dependencies = Counter()
        for u, v in dag_edges:
            path_counts[v] += path_counts[u]
        for u, v in reversed(dag_edges):
            dependencies[u] += path_counts[u] / path_counts[v] * (1 + dependencies[v])
        del dependencies[source]
        centrality.update(dependencies)
        n_pairs += len(distances) - 1
    return centrality, n_pairs


def modularity(edges, communities):
    """Compute the modularity of a community assignment, ignoring edge direction."""
    undirected = to_undirected(edges)
    total_degree = sum(map(len, undirected.values()))
    if not total_degree:
        return 0.0
    volumes = Counter()
    for title, neighbours in undirected.items():
        volumes[communities[title]] += len(neighbours)
    internal_degree = sum(
        communities[title] == communities[other]
        for title in undirected
        for other in undirected[title]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def pairwise_auc(positives, negatives):
    """Return the fraction of pairs where the positive scores higher, counting ties as half."""
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
