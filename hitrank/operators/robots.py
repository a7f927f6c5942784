"""Robot traffic: reviewed labels, daily robot share and a learned robot score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import is_rejected, log_date, request_url
from hitrank.operators.hits import complete_hits
from hitrank.operators.ranking import DAY, count_by
from hitrank.sources.workspace import checkpoint_root


def current_labels(host_labels: DataFrame) -> DataFrame:
    """Each visitor's latest reviewed label; on equal review times ``robot`` wins.

    An aggregation (max of (time, is-robot)) rather than a window, so a
    visitor reviewed many times is reduced by partial aggregation.
    """
    latest = F.max(F.struct(F.col("labelled_at"), (F.col("label") == "robot").alias("robot")))
    return (
        host_labels.groupBy("visitor")
        .agg(latest.alias("_l"))
        .select("visitor", F.when(F.col("_l.robot"), "robot").otherwise("human").alias("label"))
    )


def robot_share_by_day(hits: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Daily complete hits split into robot, human and unlabelled visitors.

    Hits are counted per (visitor, day) first, so the join with the labels
    sees one row per visitor and day however many hits a busy host makes.
    """
    counts = count_by(complete_hits(hits), ["visitor", DAY], "n")
    labelled = counts.join(current_labels(host_labels), "visitor", "left")
    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return labelled.groupBy(DAY).agg(
        F.sum("n").cast("bigint").alias("hits"),
        part(F.col("label") == "robot").alias("robot_hits"),
        part(F.col("label") == "human").alias("human_hits"),
        part(F.col("label").isNull()).alias("unlabelled_hits"),
    )


# Words that mark automated clients in host names.
ROBOT_HOST_WORDS = ("bot", "crawl", "spider", "slurp", "robot")

FEATURES = (
    "host_robot_word",
    "host_is_address",
    "log_requests",
    "head_share",
    "get_share",
    "robots_txt_share",
    "root_share",
    "distinct_url_share",
    "status_4xx_share",
    "status_304_share",
    "reject_share",
    "active_days",
    "query_share",
    "http11_share",
)


def visitor_features(records: DataFrame) -> DataFrame:
    """Per-visitor behaviour features from its records and its host name.

    One aggregation over the records keyed by visitor: partial aggregation
    collapses even the busiest relay host before the shuffle.
    """
    method = F.upper(F.get(F.split("request", " "), 0))
    url = request_url("request")
    status = F.col("status")

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    per_visitor = records.where(F.col("visitor").isNotNull()).groupBy("visitor").agg(
        F.count(F.lit(1)).alias("_n"),
        share(method == "HEAD").alias("head_share"),
        share(method == "GET").alias("get_share"),
        share(F.lower(url) == "/robots.txt").alias("robots_txt_share"),
        share(url == "/").alias("root_share"),
        F.approx_count_distinct(url).alias("_urls"),
        share(status.startswith("4")).alias("status_4xx_share"),
        share(status == "304").alias("status_304_share"),
        share(is_rejected(status)).alias("reject_share"),
        F.approx_count_distinct(log_date("time_token")).alias("active_days"),
        share(F.coalesce(url.contains("?"), F.lit(False))).alias("query_share"),
        share(F.coalesce(F.col("request").endswith("HTTP/1.1"), F.lit(False))).alias("http11_share"),
        F.bool_or(url.isNotNull() & status.isNotNull() & log_date("time_token").isNotNull()).alias("has_complete_hit"),
    )
    host = F.lower(F.col("visitor"))
    words = "|".join(ROBOT_HOST_WORDS)
    return per_visitor.select(
        "visitor",
        F.when(host.rlike(words), 1.0).otherwise(0.0).alias("host_robot_word"),
        F.when(host.rlike(r"^[0-9.]+$|:"), 1.0).otherwise(0.0).alias("host_is_address"),
        F.log1p(F.col("_n")).alias("log_requests"),
        "head_share",
        "get_share",
        "robots_txt_share",
        "root_share",
        (F.col("_urls") / F.col("_n")).alias("distinct_url_share"),
        "status_4xx_share",
        "status_304_share",
        "reject_share",
        F.col("active_days").cast("double"),
        "query_share",
        "http11_share",
        "has_complete_hit",
    )


def train_robot_model(features: DataFrame, labels: DataFrame, reg: float = 0.01):
    """Fit a logistic regression of ``robot`` on the visitor features.

    Training runs on Spark ML, distributed over the labelled visitors.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = features.join(labels, "visitor").withColumn(
        "y", F.when(F.col("label") == "robot", 1.0).otherwise(0.0)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="y", regParam=reg, maxIter=100),
        ]
    )
    return pipeline.fit(train)


def score_visitors(model, features: DataFrame) -> DataFrame:
    """``visitor, robot_score`` with the model's robot probability."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("visitor", vector_to_array("probability").getItem(1).alias("robot_score"))


def robot_visitor_scores(records: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Robot score in [0, 1] for every visitor with complete hits.

    Trains on every visitor with a current reviewed label and scores all
    visitors of the complete hits.  The features are stored, so that the log
    is read once however many passes the training takes.
    """
    checkpoint_root(records.sparkSession)  # makes sure that there is a checkpoint folder
    features = visitor_features(records).checkpoint()
    model = train_robot_model(features, current_labels(host_labels))
    return score_visitors(model, features.where("has_complete_hit"))
