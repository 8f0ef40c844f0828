import datetime as dt
import random
from collections import defaultdict

import pytest

from loglens.operators import paths
from loglens.plans import jobs

SCHEMA = "host string, ts timestamp, log_file string, line_no bigint, response_code int, endpoint string"
START = dt.datetime(2026, 3, 1, 22, 50)


def plain_paths(rows, least):
    """Visits of each path, by trying all of them."""
    hosts, visits = defaultdict(list), []
    for row in sorted(rows, key=lambda r: r[:4]):
        hosts[row[0]].append(row)
    for requests in hosts.values():
        last = None
        for _, ts, _, _, code, endpoint in requests:
            if last is None or ts - last >= dt.timedelta(minutes=30):
                visits.append([])
            last = ts
            if code == 200 and not endpoint.split("?")[0].lower().endswith((".jpg", ".png", ".css", ".js", ".ico")):
                visits[-1].append(endpoint)
    found = defaultdict(set)
    for number, pages in enumerate(visits):
        for i in range(len(pages)):
            for j in range(i + 2, len(pages) + 1):
                found[" ".join(pages[i:j]), j - i].add(number)
    return {(path, n, len(v)) for (path, n), v in found.items() if len(v) >= least}


@pytest.mark.parametrize("least", [2, 6])
def test_paths_of_a_small_log(spark, least):
    """Made-up requests, among them gaps of exactly 30 minutes and a proxy that never stops."""
    draw = random.Random(5)
    rows, now = [], defaultdict(lambda: START)
    for i in range(600):
        host = draw.choice(["proxy", "proxy", "a", "b", "c", "d"])
        now[host] += dt.timedelta(seconds=draw.choice([0, 1, 50, 1799, 1800]) if host != "proxy" else draw.choice([0, 20]))
        endpoint = draw.choice(["/", "/a", "/a", "/b?x=.png", "/c.PNG?v", "/app.js"])
        rows.append((host, now[host], f"f{draw.randint(1, 2)}", i, draw.choice([200, 200, 200, 404]), endpoint))
    found = paths.navigation_paths(spark.createDataFrame(rows, SCHEMA).repartition(4), least, 0.0)
    assert {tuple(r) for r in found.collect()} == plain_paths(rows, least)


def test_no_requests(spark):
    assert paths.navigation_paths(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_landed_lines(spark, sf01):
    found = jobs.navigation_paths(spark, sf01).collect()
    assert found and all(r["pages"] == len(r["path"].split(" ")) >= 2 for r in found)
