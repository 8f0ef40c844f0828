"""Daily and weekday averages of a log with known figures: three weeks of August 1995."""

from pyspark.sql import functions as F

from loglens.operators import parse, traffic

# day of August 1995: requests, distinct hosts, requests per host (truncated), 404s
DAYS = {
    1: (33996, 2582, 13, 243), 3: (41387, 3222, 12, 303), 4: (59554, 4190, 14, 346), 5: (31888, 2502, 12, 234),
    6: (32416, 2537, 12, 372), 7: (57355, 4106, 13, 532), 8: (60142, 4406, 13, 381), 9: (60457, 4317, 14, 279),
    10: (61245, 4523, 13, 314), 11: (61242, 4346, 14, 263), 12: (38070, 2864, 13, 195), 13: (36480, 2650, 13, 216),
    14: (59873, 4454, 13, 287), 15: (58845, 4214, 13, 326), 16: (56651, 4340, 13, 258), 17: (58980, 4385, 13, 269),
    18: (56244, 4168, 13, 255), 19: (32092, 2550, 12, 207), 20: (32963, 2560, 12, 312), 21: (55539, 4134, 13, 305),
    22: (57758, 4456, 12, 288),
}
# Monday to Sunday
WEEKDAYS = [57589, 52685, 58554, 53870, 59013, 34016, 33953]


def test_averages_of_a_log_with_known_figures(spark):
    # Made-up lines with the requests, hosts and 404s of each day.
    days = spark.createDataFrame([(d, *v) for d, v in DAYS.items()], "day int, requests int, hosts int, average int, missing int")
    rows = days.select("*", F.explode(F.sequence(F.lit(0), F.col("requests") - 1)).alias("i"))
    line = F.format_string(
        'h%d - - [%02d/Aug/1995:12:00:00 -0400] "GET /a HTTP/1.0" %d 1',
        F.col("i") % F.col("hosts"), "day", F.when(F.col("i") < F.col("missing"), 404).otherwise(200),
    )
    records = parse.valid_records(parse.parse_access_log(rows.repartition(4).select(line.alias("line")))).cache()
    assert records.count() == sum(v[0] for v in DAYS.values())
    assert dict(map(tuple, traffic.avg_requests_per_host_per_day(records).collect())) == {d: v[2] for d, v in DAYS.items()}
    assert dict(map(tuple, traffic.not_found_per_day(records).collect())) == {d: v[3] for d, v in DAYS.items()}
    weekdays = traffic.avg_requests_per_weekday(records).orderBy("weekday_number").collect()
    assert [r["avg_requests"] for r in weekdays] == WEEKDAYS
