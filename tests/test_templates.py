import random

from loglens.operators import templates
from loglens.plans import jobs

SCHEMA = "line string"


def found(spark, lines, parts=3):
    rows = spark.createDataFrame([(line,) for line in lines], SCHEMA).repartition(parts)
    return sorted(tuple(r) for r in templates.line_templates(rows).collect())


def test_made_up_formats_are_told_apart(spark):
    """Twenty invented formats of ten tokens, some with a single line, whose other tokens never repeat."""
    draw = random.Random(2)
    lines, wanted = [], {}
    for form in range(20):
        constant = sorted(draw.sample(range(10), draw.randint(5, 9)))
        count = draw.choice([1, 2, 40])
        template = [f"c{form}-{place}" if place in constant else "<*>" for place in range(10)]
        own = [" ".join(t if t != "<*>" else f"v{draw.random()}" for t in template) for _ in range(count)]
        wanted[own[0] if count == 1 else " ".join(template)] = count
        lines += own
    for parts in (1, 5):
        draw.shuffle(lines)
        rows = found(spark, lines, parts)
        assert {t: n for t, n, _ in rows} == wanted
        assert all(example in lines for _, _, example in rows)


def test_odd_lines(spark):
    rows = found(spark, ["", "", " ", "a", None, "<*> x", "y x", "y x"])
    assert {t: n for t, n, _ in rows} == {"": 2, " ": 1, "a": 1, "<*> x": 3}
    assert found(spark, []) == []


def test_landed_lines(spark, sf01):
    failed = [r["line"] for r in jobs.failed_lines(spark, sf01).where("line IS NOT NULL").collect()]
    rows = jobs.failed_line_templates(spark, sf01).collect()
    assert sum(r["lines"] for r in rows) == len(failed)
    assert len({r["template"] for r in rows}) == len(rows)
    sizes = [len(r["template"].split(" ")) for r in rows]
    assert max(map(sizes.count, sizes)) <= templates.MOST_TEMPLATES
    for r in rows:
        tokens, example = r["template"].split(" "), r["example"].split(" ")
        assert r["example"] in failed and all(t in ("<*>", e) for t, e in zip(tokens, example, strict=True))
