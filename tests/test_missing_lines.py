import os

import oracle
from loglens.plans import jobs
from loglens.sources import tables
from loglens.streaming import missing


def test_alerts_come_once_over_restarts(spark, sf01, scratch):
    """Lines land in three parts, in order; the job stops and starts again after each."""
    data = os.path.join(scratch, "data")
    lines, files = tables.scan_log_lines(spark, sf01), tables.read_log_files(spark, sf01)
    cuts = ["2000-01-01", "2026-03-05 10:00:00", "2026-03-20", "2100-01-01"]
    before = set()
    for start, end in zip(cuts, cuts[1:]):
        for name, rows, at in (("access_lines", lines, "received_at"), ("log_files", files, "rotated_at")):
            part = rows.where(f"{at} >= TIMESTAMP '{start}' AND {at} < TIMESTAMP '{end}'")
            part.coalesce(1).write.mode("append").parquet(tables.table_path(data, name))
        found = jobs.live_missing_lines(spark, data, os.path.join(scratch, "out"))
        judged = spark.read.parquet(os.path.join(scratch, "out", "judged")).select("log_file", "arrived").collect()
        assert len({r["log_file"] for r in judged}) == len(judged)
        assert before <= set(map(tuple, judged))
        before = set(map(tuple, judged))
    assert before
    oracle.assert_same(found, oracle.duck(sf01), missing.LIVE_MISSING_LINES_SQL)
