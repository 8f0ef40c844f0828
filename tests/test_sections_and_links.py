import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.operators import links, sections
from loglens.plans import jobs


def plain_sections(endpoints, share):
    """Sections judged one by one, from the longest to the shortest."""
    inside = defaultdict(set)
    for i, endpoint in enumerate(endpoints):
        path = endpoint.split("?")[0]
        for section in {path, *(path[: j + 1] for j, c in enumerate(path) if c == "/")}:
            inside[section].add(i)
    taken, found = set(), set()
    for section in sorted(inside, key=len, reverse=True):
        own = inside[section] - taken
        if own and len(own) * 100 >= share * len(endpoints):
            found.add((section, len(inside[section]), len(own)))
            taken |= inside[section]
    return found


@pytest.mark.parametrize("share", [1, 7, 30])
def test_busy_sections(spark, share):
    """Made-up endpoints, some without any slash."""
    draw = random.Random(share)
    endpoints = ["/".join(["", *(draw.choice("aab") for _ in range(draw.randint(0, 5))), draw.choice(["", "x", "y?q=/a/"])]) for _ in range(700)]
    endpoints += ["*", "?a", "", "http://a/b", "/d" * 9] * 9
    rows = spark.createDataFrame([(e,) for e in endpoints], "endpoint string").repartition(3)
    assert {tuple(r) for r in sections.busy_sections(rows, share / 100).collect()} == plain_sections(endpoints, share)


def test_no_requests(spark):
    assert sections.busy_sections(spark.createDataFrame([], "endpoint string")).isEmpty()
    assert links.page_importance(spark.createDataFrame([], "source string, target string")).isEmpty()


def plain_ranks(pairs):
    """The ranks as the solution of their linear equations."""
    pages = sorted({p for pair in pairs for p in pair})
    out = Counter(p for p, _ in pairs)
    moves = np.array([[((p, q) in pairs) / out[p] if out[p] else 1 / len(pages) for p in pages] for q in pages])
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))))


def test_page_importance(spark, sf001):
    draw = random.Random(3)
    made_up = {(f"/{draw.randint(0, 9)}", f"/{draw.randint(0, 30)}") for _ in range(60)} | {("/0", "/0"), ("/loop", "/loop")}
    for pairs in ({("/a", "/b")}, made_up):
        found = links.page_importance(spark.createDataFrame(list(pairs), "source string, target string")).collect()
        ranks = plain_ranks(pairs)
        assert {r["endpoint"]: r["rank"] for r in found} == pytest.approx(ranks, rel=1e-4)
        assert {r["endpoint"]: r["links_in"] for r in found} == {p: sum(q == p for _, q in pairs) for p in ranks}
    assert sum(r["rank"] for r in jobs.page_importance(spark, sf001).collect()) == pytest.approx(1)
