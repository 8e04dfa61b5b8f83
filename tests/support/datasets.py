"""Small synthetic test tables, many with intentionally malformed records."""

import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
INSTANT = pa.timestamp("us", tz="UTC")
TABLE_COLUMNS = {
    "dump_lines": {"line_id": WHOLE, "file_name": TEXT, "value": TEXT},
    "page_changes": {
        "change_id": WHOLE,
        "title": TEXT,
        "kind": TEXT,
        "changed_at": INSTANT,
        "received_at": INSTANT,
        "value": TEXT,
    },
    "page_labels": {
        "label_id": WHOLE,
        "title": TEXT,
        "topic": TEXT,
        "is_spam": pa.bool_(),
        "held_out": pa.bool_(),
    },
    "trusted_pages": {"title": TEXT, "topic": TEXT},
    "state_lines": {"line_id": WHOLE, "value": TEXT},
    "page_graph": {"title": TEXT, "links": pa.list_(TEXT), "start_rank": pa.float64()},
    "crawl_links": {
        "link_id": WHOLE,
        "source": TEXT,
        "target": TEXT,
        "weight": WHOLE,
        "seen_at": INSTANT,
    },
}

BASE_TIMESTAMP = datetime(2024, 3, 4, tzinfo=timezone.utc)
# The last two titles sort in opposite orders in UTF-8 and UTF-16.
TITLES = [
    "Hub",
    "A",
    "B",
    "C",
    "007",
    "1e3",
    ' "Q" ',
    "Zoë",
    "C#",
    "x,,,,,y",
    "t\tab",
    "Ｚ",
    "𠮷",
]


def write_tables(data_dir, **tables):
    """Write the standard tables as Parquet, empty unless rows are given. Return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def page(title, *links, lead=""):
    """Build the XML dump line for a page with the given title and links."""
    body = lead + " ".join(f"[[{link}]]" for link in links)
    return (
        f'<page><title>{title}</title><text xml:space="preserve">{body}</text></page>'
    )


def at(hours):
    """Return the timestamp ``hours`` after ``BASE_TIMESTAMP``, which is the start of a week."""
    return BASE_TIMESTAMP + timedelta(hours=hours)


def _generate_links(rng):
    targets = [
        *TITLES,
        "Hub",
        "Hub",
        "Hub",
        "",
        "Nowhere",
        "a",
        "A|one",
        "B| one ",
        "B#s|two",
        "R1",
    ]
    return rng.choices(targets, k=rng.randrange(12))


def _generate_dump_lines(rng):
    valid_lines = [
        page(title, *_generate_links(rng)) for title in [*TITLES, *["A"] * 8, "B"]
    ]
    edge_case_lines = [
        None,
        "",
        " \t\x01",
        "<mediawiki>",
        "<title>X</title><title>Second</title>[[A]]<text>[[B]]</text><text>[[C]] [[]]</text>",
        "<title>Gone</title><title></title><text>[[B]]</text>",
        "<title> </title><text />[[B]]",
        "<title>Across</title><text>[[B</text><text>C]]</text>",
        page("Separator", "A", lead="\u2028"),
        page(
            "Nested",
            "File:x|see [[B]] cap",
            "][[]",
            "ß_x",
            " éa__b ",
            "#top",
            "|",
            "hub|",
        ),
        page(
            "Nested",
            "File:x|see [[B]] cap",
            "][[]",
            "ß_x",
            " éa__b ",
            "#top",
            "|",
            "hub|",
        ),
    ]
    redirects = [
        page(title, *links, lead="#redirect ")
        for title, *links in [
            ("R1", "", "r2#part"),
            ("R2", "R3"),
            ("R3", "hub"),
            ("Broken", "Nowhere"),
            ("Self", "#here"),
            ("Into loop", "L1"),
            ("L1", "L2"),
            ("L2", "L1"),
            ("Aimless",),
        ]
    ]
    categories = [
        page("Category:Top", "Category:Low"),
        page("Category:Mid", "Category:Top|key", "Category:Unwritten"),
        page("Category:Low", "Category:Mid", "Category:Low"),
        page("Talk:A", "Category:Low", "Category:Top", "Into loop", "Broken"),
        page("Talk", "Category:Mid"),
        *(page(f"talk:{n}", "Category:Low", "Hub") for n in range(12)),
    ]
    split_page_lines = [
        "stray </page>",
        "<page><title>Split</title>",
        None,
        *(f"[[A]] part {n}" for n in range(30)),
        "</page>",
        "after the end",
        "<page> interrupted",
        page("Whole", "A"),
        "<page> cut off",
        "by the end of the file",
    ]
    lines_by_file = {
        "a.xml": valid_lines,
        "b c+d,{e}.xml": edge_case_lines,
        "split.gz": split_page_lines,
        "é:%41.xml": ["of another file </page>", *redirects, *categories],
    }
    lines = [
        (name, value) for name, values in lines_by_file.items() for value in values
    ]
    return [(7 * n - 40, *line) for n, line in enumerate(lines)]


def _generate_page_changes(rng):
    rows = []
    for change_id in range(90):
        title = rng.choice([*["Hub"] * 6, "A", "B", "New", "Zoë", "t\tab", "", None])
        kind = rng.choice(["put", "put", "put", "put", "delete", "protect", "PUT"])
        hours = 12 * rng.randrange(42)
        links = _generate_links(rng)
        value = rng.choice(
            [page("Other", *links), page("", *links), page("", *links), None]
        )
        rows.append(
            (change_id, title, kind, at(hours), at(hours + rng.randrange(300)), value)
        )
    return rows + rows[::4]


def _generate_state_lines(rng):
    regular_lines = [
        f"{title}\t{rng.choice(['0.25', '5.0E-6', '3', '1e+2'])},,,,,"
        + "".join(f"{link}#####" for link in _generate_links(rng))
        for title in [*TITLES, "A", "A"]
    ]
    edge_case_lines = [
        None,
        "",
        "no tab",
        "\t1,,,,,A#####",
        "E\t \x00",
        "F\t-1,,,,,",
        "G\t1e999,,,,,",
    ]
    edge_case_lines += [
        "H\t.5,,,,,",
        "I\t1,,,,A",
        "J\tNaN,,,,,",
        " K \t\x00\t2,,,,,,A#####B### \x1f",
    ]
    edge_case_lines += [
        "L\t1,,,,,#####C######D##########",
        "M\t1,,,,,A\u2028#####",
        *["N\t0,,,,,"] * 9,
    ]
    return list(enumerate(regular_lines + edge_case_lines))


def _generate_page_graph(rng):
    start_ranks = [0.5, 0.5, 2.25, 5e-324, 0.0, -1.0, None, math.nan, math.inf]
    titles = [*TITLES, *["A"] * 6, "", None]
    rows = [(title, _generate_links(rng), rng.choice(start_ranks)) for title in titles]
    rows += [
        ("Nulls", [None, "A", None, ""], 1.0),
        ("No list", None, 1.0),
        ("Line\nfeed", [], 1.0),
    ]
    rows += [
        ("Bad slot", ["a#####b"], 1.0),
        ("Odd slots", [",,", "#a", "a#\u2028"], 1e300),
    ] * 2
    rows += [(f"Mirror {n}", TITLES[: 9 + n // 3], 0.15) for n in range(7)]
    rows += [(f"Chain {n}", [f"Chain {n + 1}"], 0.15) for n in range(11)]
    rows += [(f"Ring {n}", [f"Ring {(n + 1) % 3}"], 0.15) for n in range(3)]
    rows += [("Hub", ["Chain 0", "Trap 1"], 1.0), ("Tendril", ["Chain 5"], 1.0)]
    return rows + [("Trap 1", ["Trap 2", "Nowhere"], 1.0), ("Trap 2", ["Trap 1"], 1.0)]


def _generate_crawl_links(rng):
    urls = [
        "a.example/P",
        "A.example/Q",
        "b.example",
        "É.example/R",
        "é.example/R",
        "/S",
    ]
    urls += ["", None, *["a.example/P"] * 4, *(f"c.example/{n}" for n in range(25))]
    weights = [None, -3, 0, 1, 1, 7, 10**12]
    column_choices = urls[:16], urls, weights
    rows = [(n, *map(rng.choice, column_choices), at(23 * (n % 4))) for n in range(400)]
    return rows + rows[::5] + [(400, "weightless.example/P", "b.example", 0, at(0))]


def awkward_tables():
    """Return rows for every table, covering nulls, duplicates, skew and embedded delimiters."""
    rng = random.Random(7)
    titles = [*TITLES, "Nowhere"]
    label_choices = [
        titles,
        ("ships", "birds", None),
        (True, False, None),
        (True, False, False),
    ]
    return {
        "dump_lines": _generate_dump_lines(rng),
        "page_changes": _generate_page_changes(rng),
        "page_labels": [(n, *map(rng.choice, label_choices)) for n in range(40)],
        "trusted_pages": [
            *[("A", "ships")] * 2,
            ("A", "birds"),
            ("Talk", "birds"),
            ("Zoë", None),
            ("Nowhere", "comets"),
            ("B", ""),
        ],
        "state_lines": _generate_state_lines(rng),
        "page_graph": _generate_page_graph(rng),
        "crawl_links": _generate_crawl_links(rng),
    }


def unlinked_tables():
    """Return tables with no links between pages and a change feed that deletes every page."""
    return {
        "dump_lines": [
            (5, "f", page("A", "A", "x")),
            (6, "f", page("B")),
            (7, "g", None),
        ],
        "page_changes": [
            (1, None, "put", at(0), at(0), None),
            (2, "A", "delete", at(1), at(0), None),
            (3, "B", "delete", at(200), at(0), None),
        ],
        "page_labels": [(1, "A", "ships", True, False), (2, "B", None, False, False)],
        "trusted_pages": [("Nowhere", "ships"), ("A", "birds")],
        "state_lines": [(1, "A\t0,,,,,")],
        "page_graph": [("A", ["A"], None), ("B", None, -0.0), (None, ["A"], 1.0)],
        "crawl_links": [(1, "s", "s", None, at(0))] * 3,
    }
