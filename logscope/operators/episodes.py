"""What signals mean over time: lasting episodes, the release that brought an error, and whether a filed incident goes on."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF
from logscope.functions import has_value, is_error, ts_lit
from logscope.functions.quantiles import counted_quantiles
from logscope.operators import views
from logscope.operators.incidents import incident_id
from logscope.operators.signals import signal_order

SERIES_KEYS = ["signal_name", "service", "route", "error_type", "error_signature", "deployment_sha"]
# Worst first.
SEVERITIES = ("critical", "error", "warning")


def incident_episodes(signals: DataFrame, max_gap: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Merge stored signals (``as_of`` and the signal columns) into episodes, so one lasting fault counts once.

    Signals with equal name and scope form a series, NULL matching NULL. One that starts more than ``max_gap``
    after the one before it opens a new episode. ``evaluations`` counts the times at which the episode was seen.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("time_window_start")
    gap = F.col("time_window_start") - F.lag("time_window_start").over(series)
    opens = F.when(gap <= F.lit(max_gap), 0).otherwise(1)
    worst = F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("severity"))
    numbered = signals.withColumn("_opens", opens).withColumn("_episode", F.sum("_opens").over(series))
    return numbered.groupBy(*SERIES_KEYS, "_episode").agg(
        F.min("time_window_start").alias("started_at"), F.max("time_window_end").alias("ended_at"), F.min("as_of").alias("first_detected_at"),
        F.size(F.collect_set("time_window_start")).cast("long").alias("bins"), F.size(F.collect_set("as_of")).cast("long").alias("evaluations"),
        F.max("anomaly_score").alias("peak_score"), F.min_by("severity", worst).alias("severity")).drop("_episode")


def first_deployments(logs: DataFrame) -> DataFrame:
    """When every (service, commit) was first deployed: ``service, deployment_sha, deployed_at``."""
    return (views.deployments(logs).filter(F.col("service").isNotNull() & has_value("deployment_sha"))
            .groupBy("service", "deployment_sha").agg(F.min("ingest_timestamp").alias("deployed_at")))


def live_deployment(deployed: str, at: Column) -> Column:
    """The latest of an array of ``(deployed_at, deployment_sha)`` at or before ``at``; of equal times the greatest commit."""
    return F.array_max(F.filter(deployed, lambda d: d["deployed_at"] <= at))


def error_origins(logs: DataFrame) -> DataFrame:
    """The deployment that was live when a service first logged each error signature.

    The few deployments of a service travel as one array, so each signature meets one row and no pairs are formed.
    The commit on the error row itself plays no part, as it may be missing.
    """
    errors = (views.application_errors(logs).filter(F.col("service").isNotNull() & F.col("error_signature").isNotNull())
              .groupBy("service", "error_signature").agg(F.min("ingest_timestamp").alias("first_seen"), F.max("ingest_timestamp").alias("last_seen"),
                                                         F.count(F.lit(1)).alias("occurrences")))
    deployed = first_deployments(logs).groupBy("service").agg(F.collect_list(F.struct("deployed_at", "deployment_sha")).alias("deployed"))
    return errors.join(deployed, "service", "left").withColumn("_live", live_deployment("deployed", F.col("first_seen"))).select(
        "service", "error_signature", "first_seen", "last_seen", "occurrences", "_live.deployment_sha", "_live.deployed_at")


def _without_time(incident: Column) -> Column:
    """An incident id without the time of its window; NULL for text that doesn't end in one."""
    return F.when(incident.rlike(r":[0-9]{12}\z"), F.expr("left(incident_id, length(incident_id) - 13)"))


def incident_recovery(signals: DataFrame, sent: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """For every incident filed by ``as_of``, whether its anomaly is still firing among ``signals`` or has recovered.

    Ids are compared without the time of their window. An id without such an ending matches nothing.
    """
    filed = (sent.filter((F.col("status") == "created") & (F.col("sent_at") <= ts_lit(as_of))).groupBy("incident_id")
             .agg(F.max("issue_number").alias("issue_number"), F.min("sent_at").alias("filed_at")))
    firing = (signals.select(incident_id().alias("incident_id"), "anomaly_score", "time_window_start").withColumn("_scope", _without_time(F.col("incident_id")))
              .groupBy("_scope").agg(F.max("anomaly_score").alias("current_score"), F.max("time_window_start").alias("last_window_start")))
    return filed.withColumn("_scope", _without_time(F.col("incident_id"))).join(firing, "_scope", "left").select(
        "incident_id", "issue_number", "filed_at", F.when(F.col("last_window_start").isNotNull(), "firing").otherwise("recovered").alias("state"),
        "current_score", "last_window_start")


def release_scorecard(logs: DataFrame) -> DataFrame:
    """Every release of every service against the one before it: traffic, failure rate, latency and new error signatures.

    A release is live from its first deployment until the next one's. Requests count for the release that was live,
    whatever commit they carry.
    """
    order = Window.partitionBy("service").orderBy("deployed_at", "deployment_sha")
    releases = first_deployments(logs).withColumns({
        "replaced_at": F.lead("deployed_at").over(order), "previous_sha": F.lag("deployment_sha").over(order)})
    deployed = releases.groupBy("service").agg(F.collect_list(F.struct("deployed_at", "deployment_sha")).alias("deployed"))
    # One row per service, release and duration: rates and quantiles follow from the counts.
    live = live_deployment("deployed", F.col("ingest_timestamp"))["deployment_sha"]
    failed = F.coalesce(F.col("status_code") >= 500, F.lit(False)) | is_error()
    cells = (views.http_requests(logs).join(deployed, "service").select("service", live.alias("deployment_sha"), failed.alias("failed"),
                                                                     F.when(F.col("duration_ms") >= 0, F.col("duration_ms")).alias("_v"))
             .filter("deployment_sha is not null").groupBy("service", "deployment_sha", "_v")
             .agg(F.count(F.lit(1)).alias("_c"), F.count_if("failed").alias("_f")))
    key = ["service", "deployment_sha"]
    traffic = cells.groupBy(*key).agg(F.sum("_c").alias("requests"), (F.sum("_f") / F.sum("_c")).alias("error_rate"))
    latency = counted_quantiles(cells.filter("_v is not null").drop("_f"), key, [0.95], ["p95_duration_ms"]).drop("count")
    origins = error_origins(logs).filter("deployment_sha is not null").groupBy(*key).agg(F.count(F.lit(1)).alias("new_signatures"))
    scored = releases.join(traffic, key, "left").join(latency, key, "left").join(origins, key, "left").fillna(0, ["requests", "new_signatures"])
    return scored.select(*key, "deployed_at", "replaced_at", "previous_sha", "requests", "error_rate", "p95_duration_ms",
                         *[(F.col(c) - F.lag(c).over(order)).alias(name) for c, name in (("error_rate", "error_rate_change"), ("p95_duration_ms", "p95_change"))],
                         "new_signatures")


def threshold_tuning(signals: DataFrame, thresholds: tuple[float, ...] = (1.5, 2.0, 3.0, 5.0, 10.0)) -> DataFrame:
    """How many incidents each score threshold would have filed, from stored signals (``as_of`` and the signal columns).

    At every evaluation time the strongest signal is the incident, if it reaches the threshold. An incident met
    again at a later time counts once.
    """
    first = F.row_number().over(Window.partitionBy("as_of").orderBy(*signal_order())) == 1
    rows = signals.select("anomaly_score", "as_of", "service", incident_id().alias("incident_id"), first.alias("first"))
    reached = rows.withColumn("threshold", F.explode(F.filter(F.array(*[F.lit(float(t)) for t in thresholds]), lambda t: F.col("anomaly_score") >= t)))
    counts = reached.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if("first").alias("runs"),
        F.count_distinct(F.when(F.col("first"), F.col("incident_id"))).alias("incidents"),
        F.count_distinct(F.when(F.col("first"), F.col("service"))).alias("services"))
    every = signals.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return every.join(counts, "threshold", "left").fillna(0, ["signals", "runs", "incidents", "services"]).orderBy("threshold")
