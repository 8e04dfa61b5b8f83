"""Test graphs for measuring shuffle size."""

import random

TITLE_BYTES = 400


def make_long_title_link_lists(n_pages=200):
    """Build link lists with long, incompressible titles, including duplicate and broken links."""
    rng = random.Random(0)
    titles = [rng.randbytes(TITLE_BYTES // 2).hex() for _ in range(n_pages)]
    link_lists = {title: [*rng.choices(titles, k=2), "Nowhere"] for title in titles}
    return link_lists | {
        titles[0]: [],
        titles[1]: ["", titles[1], titles[2], titles[2]],
    }
