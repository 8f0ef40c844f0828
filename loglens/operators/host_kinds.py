"""Tell crawlers, proxies and people apart by what their hosts request.

Crawlers fetch pages without the images and scripts on them and don't revalidate
cached copies; proxies serve many users around the clock; people do neither. A
Gaussian naive Bayes classifier learns these habits from hosts that someone has
looked up. It needs only sums per kind, so leaving a host out of its own model
is a subtraction: every labelled host is judged without its own label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.traffic import NOT_FOUND, local_date

KINDS = ("crawler", "proxy", "person")
# Files that a browser fetches along with a page.
_PAGE_PARTS = r"(?i)\.(css|js|png|jpe?g|gif|svg|ico|webp|woff2?)(\?.*)?$"
_NOT_MODIFIED = 304
# Added to each variance, so that a habit all known hosts of a kind share is no absolute rule.
_LEAST_VARIANCE = 0.01


def host_activity(records: DataFrame) -> DataFrame:
    """Counts per host, user and local date: all that the kinds and their daily shares need."""
    return records.groupBy("host", "user_id", local_date().alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("endpoint").rlike(_PAGE_PARTS)).alias("page_parts"),
        F.count_if(F.col("response_code") == _NOT_MODIFIED).alias("not_modified"),
        F.count_if(F.col("response_code") == NOT_FOUND).alias("not_found"),
        F.count_if(F.col("method") == "HEAD").alias("heads"),
        F.bit_or(F.expr("shiftleft(1, hour(ts_local))")).alias("hours"),
    )


def _habits() -> list[Column]:
    """The behaviour of a host as numbers of similar size."""
    shares = [F.col(c) / F.col("requests") for c in ("page_parts", "not_modified", "not_found", "heads")]
    return [*shares, F.log1p("users"), F.log("dates"), F.bit_count("hours") / 24]


def host_kinds(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """host, requests, label and predicted_kind of every active host.

    ``label`` is the host's kind in ``labels`` (host, kind) if it is one of
    ``KINDS``. ``predicted_kind`` comes from a model that has not seen that label;
    it is NULL where there are no labels at all. Kinds that only the host itself
    stands for can't be predicted for it; with no other label left it is 'person'.
    Reads ``activity`` twice, so pass a written table.
    """
    per_host = activity.groupBy("host").agg(
        *[F.sum(c).alias(c) for c in ("requests", "page_parts", "not_modified", "not_found", "heads")],
        F.count_distinct(F.when(F.col("user_id") != "-", F.col("user_id"))).alias("users"),
        F.count_distinct("date").alias("dates"),
        F.bit_or("hours").alias("hours"),
    )
    known = labels.where(F.col("kind").isin(*KINDS)).groupBy("host").agg(F.min("kind").alias("label"))
    names = [f"_x{i}" for i in range(len(_habits()))]
    hosts = per_host.join(known, "host", "left").select("host", "requests", "label", *[x.alias(n) for x, n in zip(_habits(), names)])

    sums = [F.count_if(F.col("label") == k).alias(k) for k in KINDS]
    for k in KINDS:
        for n in names:
            value = F.when(F.col("label") == k, F.col(n))
            sums += [F.coalesce(F.sum(value), F.lit(0.0)).alias(k + n), F.coalesce(F.sum(value * value), F.lit(0.0)).alias(k + n + "²")]
    learned = hosts.agg(*sums).first().asDict()
    if not any(learned[k] for k in KINDS):
        return hosts.select("host", "requests", "label", F.lit(None).cast("string").alias("predicted_kind"))

    def likelihood(kind: str) -> Column:
        own = F.coalesce((F.col("label") == kind).cast("double"), F.lit(0.0))
        count = F.lit(float(learned[kind])) - own
        total = F.log(count)
        for n in names:
            mean = (F.lit(learned[kind + n]) - own * F.col(n)) / count
            square = (F.lit(learned[kind + n + "²"]) - own * F.col(n) * F.col(n)) / count
            variance = F.greatest(square - mean * mean, F.lit(0.0)) + _LEAST_VARIANCE
            total -= (F.col(n) - mean) * (F.col(n) - mean) / (variance * 2) + F.log(variance) / 2
        return F.when(count > 0.5, total)

    scores = F.array(*[F.struct(likelihood(k).alias("score"), F.lit(k).alias("kind")) for k in KINDS])
    best = F.array_max(F.filter(scores, lambda s: s["score"].isNotNull()))["kind"]
    return hosts.select("host", "requests", "label", F.coalesce(best, F.lit("person")).alias("predicted_kind"))


def held_out_accuracy(kinds: DataFrame, min_requests: int = 20) -> DataFrame:
    """Per label: hosts with at least ``min_requests`` requests and the share predicted right."""
    return kinds.where(F.col("label").isNotNull() & (F.col("requests") >= min_requests)).groupBy("label").agg(
        F.count(F.lit(1)).alias("hosts"), F.avg((F.col("label") == F.col("predicted_kind")).cast("int")).alias("accuracy")
    )


def crawler_share_per_date(activity: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per local date: requests, those from crawlers and proxies, and their share.

    A known label goes before the prediction. Hosts are counted per date before
    they meet their kind, so a busy proxy is a few rows.
    """
    daily = activity.groupBy("host", "date").agg(F.sum("requests").alias("requests"))
    automated = kinds.where(F.coalesce("label", "predicted_kind").isin("crawler", "proxy")).select("host", F.lit(True).alias("_automated"))
    per_date = daily.join(automated, "host", "left").groupBy("date").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("_automated"), F.col("requests"))), F.lit(0)).alias("automated_requests"),
    )
    return per_date.withColumn("share", F.col("automated_requests") / F.col("requests"))
