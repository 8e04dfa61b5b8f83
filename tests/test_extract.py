"""Tests for title and link extraction. All markup is synthetic, often intentionally malformed."""

import pytest
from pyspark.sql.functions import col

from linkloom.functions import markup
from linkloom.operators import extract, redirects
from tests.support.datasets import page
from tests.support.plain import collect_by_title, frame


def make_lines_df(spark, *values):
    return frame(spark, list(enumerate(values)), "line_id BIGINT, value STRING")


@pytest.mark.parametrize(
    ("line", "title", "links"),
    [
        ("<title>A</title><text>[[B]] [[B]] [[A]]</text>", "A", ["B", "B", "A"]),
        ("<title>X</title><title>A</title><text>[[B]]</text>", "A", ["B"]),
        ("<title>A</title><title></title><text>[[B]]</text>", None, None),
        ("<text>[[B]]</text>", None, None),
        ("<TITLE>A</TITLE>", None, None),
        (None, None, None),
        ("<title> Côte &amp; Co </title>", " Côte &amp; Co ", []),
        (
            '<title>A</title>[[X]]<text a="1">[[B]]</text><text>[[C]]</text>',
            "A",
            ["B", "C"],
        ),
        ("<title>A</title><text />[[B]]", "A", []),
        ("<title>A</title><text>[[B</text><text>C]]</text>", "A", []),
        ("<title>A</title><text>[[B]]\u2028</text>", "A", []),
        ("<title>A</title><text>[[B]]\x85<text>[[C]]</text>", "A", ["C"]),
        (
            "<title>A</title><text>[[B|b]] [[B#s]] [[ b ]]</text>",
            "A",
            ["B|b", "B#s", " b "],
        ),
        (
            "<title>A</title><text>[[File:x|see [[B]] cap]]</text>",
            "A",
            ["File:x|see B"],
        ),
        ("<title>A</title><text>[[a][[]b]] [[[c]]]</text>", "A", ["ab", "[c"]),
        ("<title>A</title><text>[[]] [[B]] [[]]</text>", "A", ["", "B"]),
        ("<title>A</title><text>[[]]</text>", "A", []),
        (
            "<title>A</title><text>[[C#]] [[D]] [[x,,,,,y]]</text>",
            "A",
            ["C#", "D", "x,,,,,y"],
        ),
    ],
)
def test_extracts_title_and_links(spark, line, title, links):
    graph_df = extract.build_link_graph(make_lines_df(spark, line))
    assert collect_by_title(graph_df, "links") == ({title: links} if title else {})


def test_multi_megabyte_line_is_not_truncated(spark):
    links = [f"Target {n}" for n in range(200_000)]
    graph_df = extract.build_link_graph(make_lines_df(spark, page("List", *links, "")))
    assert collect_by_title(graph_df, "links") == {"List": links}


@pytest.mark.parametrize(
    ("values", "expected"),
    [([None, ""], (0, 1.0)), (["", " ", "<wiki>", "x", "x"], (4, 0.25))],
)
def test_every_nonempty_line_counts_as_a_page(spark, values, expected):
    assert tuple(extract.count_pages(make_lines_df(spark, *values)).first()) == expected


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        ("a_b _ c#Part#2|x|y", ("A b c", "Part#2", "x|y")),
        ("x|label#not a section", ("X", None, "label#not a section")),
        (" _#top|", (" own_title", "top", "")),
        ("ßa", ("ßa", None, None)),
        ("ﬁn", ("ﬁn", None, None)),
        ("𐐨a", ("𐐀a", None, None)),
        ("\u00a0a\t", ("\u00a0a\t", None, None)),
    ],
)
def test_link_markup_is_split(spark, target, expected):
    links_df = frame(spark, [(" own_title", target)], "title STRING, target STRING")
    assert (
        tuple(redirects.split_link_markup(links_df).drop("title").first()) == expected
    )


def test_namespaces_are_configurable(spark):
    titles_df = frame(
        spark, [("Help:A",), ("Help",), ("File:A",), ("help:A",)], "title STRING"
    )
    namespaces_df = titles_df.select(markup.namespace(col("title"), ["Help"]))
    assert [namespace for (namespace,) in namespaces_df.collect()] == [
        "Help",
        "Main",
        "Main",
        "Main",
    ]


def test_resolves_long_redirect_chains_and_detects_loops(spark, work):
    chain = [page(f"R{n}", f"R{n + 1}", lead="#REDIRECT ") for n in range(300)]
    loop = [page(f"L{n}", f"L{(n + 1) % 70}", lead="#REDIRECT ") for n in range(70)]
    versions_df = redirects.latest_versions(
        make_lines_df(spark, *chain, *loop, page("R300")), work
    )
    resolved_df = redirects.resolve_redirects(versions_df, work)
    assert collect_by_title(resolved_df, "status", "final_title", "hops") == {
        **{f"R{n}": ("ok", "R300", 300 - n) for n in range(300)},
        **{f"L{n}": ("loop", None, None) for n in range(70)},
    }
