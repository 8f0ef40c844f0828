"""Latin-9 decoding and encoding, text round trips and extract outputs."""

import os
from loglens.plans import report


VALID = 'h - - [0{}/Mar/2026:00:00:00 +0100] "GET /{} HTTP/1.1" 200 1'


def test_report_of_text_log_files(spark, tmp_path):
    (tmp_path / "log").write_text("\n".join([VALID.format(2, "a")] * 3 + ["", "junk", ""] + ["junk"]))
    rows = [tuple(r) for r in report.text_log_report(spark, str(tmp_path)).collect()]
    assert {("parse_summary", 1, "valid", 3), ("parse_summary", 2, "failed", 4), ("requests_per_day", 2, "2", 3)} <= set(rows)
    preview = sorted(r[1:3] for r in rows if r[0] == "failed_lines_preview")
    assert preview == [(1, ""), (2, ""), (3, "junk"), (4, "junk")]
