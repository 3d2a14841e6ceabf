"""Incident evidence, routing, policy and reports for the top anomaly signals.

Each step applies to a whole DataFrame of ranked signals (the output of
``signals.top_signals``, at most ``limit`` rows), so broadcasting it is safe:
its size is bounded by that limit, not by the data. Log scans join against
it on ``service`` and aggregate per signal ``rank``; per-signal top-k uses
``row_number`` filters, which Spark limits per partition before shuffling.
An empty string counts as a missing value throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from logscope.functions import has_value, in_window, is_error, is_failure, truthy, ts_lit, utc_text
from logscope.functions.quantiles import group_quantiles
from logscope.functions.timebins import as_utc
from logscope.schema import SIGNAL_COLUMNS

# Anomaly types a coding agent may be asked to fix.
SAFE_TYPES = ("APPLICATION_ERROR", "FRONTEND_API_ERROR_SPIKE", "POST_DEPLOYMENT_ERROR", "HIGH_LATENCY")
# Words that suggest the incident points at code (matched case-insensitively as substrings).
CODE_HINTS = ("route", "file", "stack", "exception", "deployment", "regression", "api", "component")
HANDOFF_RATIONALE = "scoped_actionable_mapped"


def _scope_filters(sig: str = "s", log: str = "l") -> Column:
    """Service equality plus equality on each scope column the signal has a value for."""
    cond = F.col(f"{log}.service") == F.col(f"{sig}.service")
    for c in ("route", "error_signature", "deployment_sha", "error_type"):
        cond = cond & (~has_value(F.col(f"{sig}.{c}")) | (F.col(f"{log}.{c}") == F.col(f"{sig}.{c}")))
    return cond


def incident_id(signal: str = "") -> Column:
    """``signal_name:service:scope:yyyyMMddHHmm`` of the signal's bin (UTC)."""
    p = f"{signal}." if signal else ""
    scope = F.coalesce(*[F.when(has_value(F.col(p + c)), F.col(p + c)) for c in ("error_signature", "route", "deployment_sha")],
                       F.lit("-"))
    return F.concat_ws(":", F.col(p + "signal_name"), F.coalesce(F.col(p + "service"), F.lit("")), scope,
                       utc_text(F.col(p + "time_window_start"), "yyyyMMddHHmm"))


# Evidence ----------------------------------------------------------------------------

EVIDENCE_COLUMNS = ["ingest_timestamp", "service", "severity", "event_type", "method", "route", "status_code", "duration_ms",
                    "deployment_sha", "error_type", "error_message", "error_signature", "trace_id"]


def evidence_rows(top: DataFrame, logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 14, n: int = 10,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Newest ``n`` log rows of the last 14 days matching each signal's service and scope."""
    end = as_utc(as_of)
    rows = logs.filter(in_window(end - timedelta(days=days), end, settings) & F.col("service").isNotNull())
    sigs = F.broadcast(top.select("rank", "service", "route", "error_signature", "deployment_sha", "error_type").alias("s"))
    matched = rows.alias("l").join(sigs, _scope_filters(), "inner").select(F.col("s.rank").alias("rank"), *[F.col(f"l.{c}").alias(c) for c in EVIDENCE_COLUMNS + ["insert_id"]])
    w = Window.partitionBy("rank").orderBy(F.col("ingest_timestamp").desc(), F.col("insert_id").asc_nulls_last())
    return (matched.withColumn("row_number", F.row_number().over(w)).filter(F.col("row_number") <= n)
            .select(F.col("rank").cast("int"), F.col("row_number").cast("int"), *EVIDENCE_COLUMNS))


def evidence_last_hour(top: DataFrame, logs: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The service's last hour per signal: events, 5xx count and share, mean duration, newest commit."""
    end = as_utc(as_of)
    services = F.broadcast(top.select("service").filter(F.col("service").isNotNull()).distinct())
    rows = logs.filter(in_window(end - timedelta(hours=1), end, settings)).join(services, "service", "left_semi")
    newest_sha = F.max_by(F.when(has_value("deployment_sha"), F.col("deployment_sha")),
                          F.when(has_value("deployment_sha"), F.struct("ingest_timestamp", "deployment_sha")))
    per_service = rows.groupBy("service").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status_code") >= 500).alias("error_5xx"),
        F.avg("duration_ms").alias("avg_raw"),
        newest_sha.alias("latest_sha"))
    out = top.select("rank", "service").join(per_service, "service", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("rank").cast("int"), "service", total.alias("total"),
        F.col("error_5xx").cast("bigint").alias("error_5xx"),
        F.round(F.col("error_5xx").cast("decimal(20,0)") / F.col("total"), 4).cast("double").alias("error_rate"),
        F.round(F.col("avg_raw").cast("decimal(38,10)"), 1).cast("double").alias("avg_ms"),
        "latest_sha").orderBy("rank")


def _cell(c: Column, width: int | None = 100) -> Column:
    text = F.coalesce(F.nullif(c.cast("string"), F.lit("")), F.lit("N/A"))
    text = F.regexp_replace(F.regexp_replace(text, r"\|", r"\\|"), r"[\r\n]+", " ")
    return text if width is None else F.substring(text, 1, width)


def evidence_text(rows: DataFrame, last_hour: DataFrame) -> DataFrame:
    """Markdown evidence per signal: a table of matching rows (or a no-match line) and last-hour figures.

    Each signal has at most ``n`` evidence rows, so the per-rank list is bounded.
    """
    header = ("| Time | Severity | Event | Method | Route | Status | Duration ms | Error type | Message |\n"
              "|---|---|---|---|---|---|---|---|---|")
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(F.col(c)) for c in (
        "ingest_timestamp", "severity", "event_type", "method", "route", "status_code", "duration_ms", "error_type", "error_message")]),
        F.lit(" |"))
    tables = (rows.select("rank", F.struct("row_number", line.alias("line")).alias("r"))
              .groupBy("rank").agg(F.sort_array(F.collect_list("r")).alias("rs"))
              .select("rank", F.concat_ws("\n", F.lit(header), F.array_join(F.transform("rs", lambda r: r["line"]), "\n")).alias("table")))
    figures = F.concat(
        F.lit("**Last hour:** "), F.col("total").cast("string"), F.lit(" events, "),
        F.coalesce(F.col("error_5xx").cast("string"), F.lit("N/A")), F.lit(" 5xx (error rate "),
        F.coalesce(F.col("error_rate").cast("string"), F.lit("N/A")), F.lit("), mean duration "),
        F.coalesce(F.col("avg_ms").cast("string"), F.lit("N/A")), F.lit(" ms, latest commit "),
        F.coalesce(F.col("latest_sha"), F.lit("N/A")), F.lit("."))
    out = last_hour.join(tables, "rank", "left")
    body = F.concat_ws("\n\n",
                       F.coalesce(F.col("table"), F.lit("_No log rows matched this signal's service and scope in the last 14 days._")),
                       figures)
    return out.select(F.col("rank").cast("int"), body.alias("evidence")).orderBy("rank")


def evidence_question(top: DataFrame) -> DataFrame:
    """Which investigation question fits each signal, with its scope clause."""
    kind = (F.when(F.col("anomaly_type") == "HIGH_LATENCY", "latency")
            .when(F.col("anomaly_type") == "POST_DEPLOYMENT_ERROR", "deployment").otherwise("errors"))
    scope = F.concat(
        F.when(has_value("route"), F.concat(F.lit(" on route `"), F.col("route"), F.lit("`"))).otherwise(F.lit("")),
        F.when(has_value("error_signature"), F.concat(F.lit(" with error signature `"), F.col("error_signature"), F.lit("`"))).otherwise(F.lit("")),
        F.when(has_value("deployment_sha"), F.concat(F.lit(" for deployment `"), F.col("deployment_sha"), F.lit("`"))).otherwise(F.lit("")))
    svc = F.coalesce(F.col("service"), F.lit("unknown"))
    score = F.col("anomaly_score").cast("string")
    question = (F.when(kind == "latency", F.concat(
        F.lit("Why is latency high for service `"), svc, F.lit("`"), scope,
        F.lit(" (anomaly score "), score,
        F.lit(")? Compare the p95 of the last 30 minutes with the previous 2 hours, find when the spike began and which commit is running.")))
        .when(kind == "deployment", F.concat(
            F.lit("Did the latest deployment of service `"), svc, F.lit("`"), scope,
            F.lit(" cause a regression (anomaly score "), score,
            F.lit(")? Compare the failure rate before and after it and list the top error signatures since.")))
        .otherwise(F.concat(
            F.lit("What errors is service `"), svc, F.lit("`"), scope,
            F.lit(" producing (anomaly score "), score,
            F.lit(")? List the frequent error signatures and affected routes of the last 30 minutes and the failure rate against the previous 2 hours."))))
    return top.select(F.col("rank").cast("int"), kind.alias("question_kind"), scope.alias("scope_clause"), question.alias("question"))


def _rank_scoped(top: DataFrame, logs: DataFrame, start: datetime, end: datetime, settings: Settings,
                 use_route: bool) -> DataFrame:
    """Log rows of ``[start, end]`` per signal rank on the signal's service (and route when it has one)."""
    sigs = F.broadcast(top.select("rank", "service", "route").alias("s"))
    cond = F.col("l.service") == F.col("s.service")
    if use_route:
        cond = cond & (~has_value(F.col("s.route")) | (F.col("l.route") == F.col("s.route")))
    rows = logs.filter(in_window(start, end, settings)).alias("l")
    return rows.join(sigs, cond, "inner").select(F.col("s.rank").alias("rank"), "l.*")


def latency_evidence(top: DataFrame, logs: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     latency_signals: DataFrame | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent against prior p95, when the spike began and the commit running now, per latency signal."""
    from logscope.operators.signals import latency_anomalies

    end = as_utc(as_of)
    sig = top.filter(F.col("anomaly_type") == "HIGH_LATENCY")
    recent_start, prior_start = end - timedelta(minutes=30), end - timedelta(minutes=150)
    req = logs.filter((F.col("event_type") == "http_request") & (F.col("duration_ms") >= 0))
    rows = _rank_scoped(sig, req, prior_start, end, settings, use_route=True)
    recent = F.col("ingest_timestamp") >= ts_lit(recent_start)
    sha_ok = recent & has_value("deployment_sha")
    q = group_quantiles(rows.withColumn("_recent", recent), ["rank", "_recent"], "duration_ms", [0.95], ["p95"])
    pct = q.groupBy("rank").agg(F.max(F.when(F.col("_recent"), F.col("p95"))).alias("p95_recent"),
                                F.max(F.when(~F.col("_recent"), F.col("p95"))).alias("p95_prior"))
    agg = rows.groupBy("rank").agg(
        F.count_if(recent).alias("requests_recent"),
        F.count_if(~recent).alias("requests_prior"),
        F.max_by(F.when(sha_ok, F.col("deployment_sha")), F.when(sha_ok, F.struct("ingest_timestamp", "deployment_sha"))).alias("running_sha"))
    lat = latency_signals if latency_signals is not None else latency_anomalies(logs, as_of, settings=settings)
    began = lat.groupBy("service", "route").agg(F.min("time_window_start").alias("spike_started"))
    out = (sig.select("rank", "service", "route").join(agg, "rank", "left").join(pct, "rank", "left")
           .join(F.broadcast(began) if latency_signals is not None else began, ["service", "route"], "left"))
    return out.select(F.col("rank").cast("int"), "p95_recent", "p95_prior",
                      F.coalesce("requests_recent", F.lit(0)).cast("bigint").alias("requests_recent"),
                      F.coalesce("requests_prior", F.lit(0)).cast("bigint").alias("requests_prior"),
                      "spike_started", "running_sha").orderBy("rank")


def _top_signatures(rows: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` most frequent non-NULL signatures per rank, ties by signature ascending."""
    counts = rows.filter(F.col("error_signature").isNotNull()).groupBy("rank", "error_signature").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("rank").orderBy(F.col("c").desc(), F.col("error_signature").asc())
    top = counts.withColumn("i", F.row_number().over(w)).filter(F.col("i") <= n)
    return top.groupBy("rank").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "error_signature"))),
                                               lambda s: s["error_signature"]).alias("top_signatures"))


def deploy_evidence(top: DataFrame, logs: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    settings: Settings = DEFAULT_SETTINGS, before: timedelta = timedelta(hours=2)) -> DataFrame:
    """Failure rate before and after the service's latest deployment and its top signatures since."""
    end = as_utc(as_of)
    sig = top.filter(F.col("anomaly_type") == "POST_DEPLOYMENT_ERROR")
    services = F.broadcast(sig.select("service").distinct())
    deploys = (logs.filter((F.col("event_type") == "deployment") & in_window(None, end, settings))
               .join(services, "service", "left_semi")
               .groupBy("service", "deployment_sha").agg(F.min("ingest_timestamp").alias("deployed_at")))
    latest = deploys.groupBy("service").agg(
        F.max_by(F.struct("deployment_sha", "deployed_at"), F.struct("deployed_at", "deployment_sha")).alias("d")
    ).select("service", F.col("d.deployment_sha").alias("latest_sha"), F.col("d.deployed_at").alias("deployed_at"))
    per_sig = sig.select("rank", "service").join(latest, "service", "left")
    ps = F.broadcast(per_sig.filter(F.col("deployed_at").isNotNull()).alias("p"))
    window = (F.col("l.ingest_timestamp") >= F.col("p.deployed_at") - F.expr(f"INTERVAL {int(before.total_seconds())} SECONDS"))
    rows = (logs.filter(in_window(None, end, settings)).alias("l")
            .join(ps, (F.col("l.service") == F.col("p.service")) & window & (F.col("l.ingest_timestamp") <= ts_lit(end)), "inner")
            .select(F.col("p.rank").alias("rank"), F.col("p.deployed_at").alias("deployed_at"), "l.*"))
    after = F.col("ingest_timestamp") >= F.col("deployed_at")
    http = F.col("event_type") == "http_request"
    rates = rows.groupBy("rank").agg(
        F.count_if(http & ~after).alias("requests_before"),
        F.count_if(http & ~after & is_failure()).alias("fail_before"),
        F.count_if(http & after).alias("requests_after"),
        F.count_if(http & after & is_failure()).alias("fail_after"))
    sigs = _top_signatures(rows.filter(after & is_error()))
    out = per_sig.join(rates, "rank", "left").join(sigs, "rank", "left")
    rb, ra = F.coalesce("requests_before", F.lit(0)), F.coalesce("requests_after", F.lit(0))
    return out.select(
        F.col("rank").cast("int"), "latest_sha", "deployed_at",
        rb.cast("bigint").alias("requests_before"), F.try_divide(F.col("fail_before"), F.nullif(rb, F.lit(0))).alias("error_rate_before"),
        ra.cast("bigint").alias("requests_after"), F.try_divide(F.col("fail_after"), F.nullif(ra, F.lit(0))).alias("error_rate_after"),
        F.coalesce("top_signatures", F.array().cast("array<string>")).alias("top_signatures")).orderBy("rank")


def error_evidence(top: DataFrame, logs: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Frequent signatures, affected routes and failure rate against a 2-hour baseline, per other signal."""
    end = as_utc(as_of)
    sig = top.filter(~truthy(F.col("anomaly_type").isin("HIGH_LATENCY", "POST_DEPLOYMENT_ERROR")))
    rows = _rank_scoped(sig, logs, end - timedelta(minutes=150), end, settings, use_route=False)
    recent = F.col("ingest_timestamp") >= ts_lit(end - timedelta(minutes=30))
    http = F.col("event_type") == "http_request"
    rates = rows.groupBy("rank").agg(
        F.count_if(http & recent).alias("requests_recent"),
        F.count_if(http & recent & is_failure()).alias("fail_recent"),
        F.count_if(http & ~recent).alias("requests_baseline"),
        F.count_if(http & ~recent & is_failure()).alias("fail_baseline"))
    errors_recent = rows.filter(recent & is_error())
    sigs = _top_signatures(errors_recent)
    routes = (errors_recent.filter(F.col("route").isNotNull()).select("rank", "route").distinct()
              .groupBy("rank").agg(F.sort_array(F.collect_list("route")).alias("routes")))
    out = sig.select("rank").join(rates, "rank", "left").join(sigs, "rank", "left").join(routes, "rank", "left")
    rr, rb = F.coalesce("requests_recent", F.lit(0)), F.coalesce("requests_baseline", F.lit(0))
    empty = F.array().cast("array<string>")
    return out.select(
        F.col("rank").cast("int"),
        F.coalesce("top_signatures", empty).alias("top_signatures"), F.coalesce("routes", empty).alias("routes"),
        F.try_divide(F.col("fail_recent"), F.nullif(rr, F.lit(0))).alias("error_rate_recent"),
        F.try_divide(F.col("fail_baseline"), F.nullif(rb, F.lit(0))).alias("error_rate_baseline"),
        rr.cast("bigint").alias("requests_recent"), rb.cast("bigint").alias("requests_baseline")).orderBy("rank")


def service_recent_errors(logs: DataFrame, service: str = "backend", as_of: datetime = DEFAULT_AS_OF, n: int = 20,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One service's newest error records of the last hour."""
    end = as_utc(as_of)
    rows = logs.filter((F.col("service") == service) & is_error() & in_window(end - timedelta(hours=1), end, settings))
    return (rows.orderBy(F.col("ingest_timestamp").desc(), F.col("insert_id").asc_nulls_last()).limit(n)
            .select("ingest_timestamp", "error_type", "error_message", "error_signature", "route", "deployment_sha"))


# Routing and policy -----------------------------------------------------------------


def _real_repo(c: Column) -> Column:
    return has_value(c) & ~truthy(c.startswith("<"))


def repository_map(repos: DataFrame) -> DataFrame:
    """The effective map: defaults then overrides in position order; a later entry replaces the
    value but keeps the first entry's place in map order. One row per exact service name."""
    order = F.struct(F.when(F.col("origin") == "default", 0).otherwise(1).alias("o"), F.col("position"))
    entries = repos.filter(F.col("origin").isin("default", "override"))
    return entries.groupBy("service").agg(F.max_by("repo", order).alias("repo"), F.min(order).alias("place"))


def route_incidents(top: DataFrame, repos: DataFrame, fallback_repo: str | None = None) -> DataFrame:
    """Target repository per signal: its service's real mapping, else the fallback, else the
    first real mapping in map order, else NULL. Placeholders start with ``<``."""
    mapping = repository_map(repos)
    first_real = mapping.filter(_real_repo(F.col("repo"))).agg(F.min_by("repo", "place")).scalar()
    fallback = F.lit(fallback_repo).cast("string")
    joined = top.select("rank", "service").join(F.broadcast(mapping.select("service", F.col("repo").alias("mapped"))), "service", "left")
    target = (F.when(_real_repo(F.col("mapped")), F.col("mapped"))
              .when(has_value(fallback), fallback)
              .otherwise(first_real))
    return joined.select(F.col("rank").cast("int"), "service", target.alias("target_repo")).orderBy("rank")


def classify_policy(top: DataFrame, routed: DataFrame, evidence: DataFrame | None = None) -> DataFrame:
    """Whether each incident may go to a coding agent, with every failed check as a reason."""
    ev = (evidence.groupBy("rank").agg(F.count(F.lit(1)).alias("ev_rows")) if evidence is not None
          else top.select("rank", F.lit(0).alias("ev_rows")).limit(0))
    df = top.join(routed.select("rank", "target_repo"), "rank", "left").join(ev, "rank", "left")
    repo = F.col("target_repo")
    hint_text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                           ("alert_name", "signal_name", "error_type", "error_signature", "service")]))
    has_hint = F.lit(False)
    for h in CODE_HINTS:
        has_hint = has_hint | F.contains(hint_text, F.lit(h))
    has_hint = has_hint | (F.coalesce(F.col("ev_rows"), F.lit(0)) > 0)
    reasons = F.array_compact(F.array(
        F.when(~has_value(repo), F.lit("no_repository")).when(repo.startswith("<"), F.lit("placeholder_repository")),
        F.when(~truthy(F.upper(F.col("anomaly_type")).isin(*SAFE_TYPES)), F.lit("unsafe_type")),
        F.when(~(has_value("route") | has_value("error_signature") | has_value("deployment_sha")), F.lit("no_scope")),
        F.when(~has_hint, F.lit("no_code_hint")),
        F.when(~truthy(F.lower(F.col("severity")).isin("error", "critical")), F.lit("low_severity"))))
    candidate = F.size(reasons) == 0
    return df.select(
        F.col("rank").cast("int"), "target_repo", candidate.alias("handoff_candidate"),
        F.when(candidate, F.lit("copilot_candidate")).otherwise(F.lit("issue_only")).alias("action"),
        F.when(candidate, F.array(F.lit(HANDOFF_RATIONALE))).otherwise(reasons).alias("reasons")).orderBy("rank")


# Rendering and dispatch ----------------------------------------------------------------


def incident_title(top: DataFrame, title_prefix: str = "[Anomaly]", first_label: str = "anomaly-signal") -> DataFrame:
    """Issue title and labels per signal."""
    scope = F.coalesce(*[F.when(has_value(c), F.col(c)) for c in ("route", "error_signature", "service")], F.lit("unknown scope"))
    name = F.when(has_value("alert_name"), F.col("alert_name")).otherwise(F.lit("Anomaly Signal"))
    title = F.concat(F.lit(title_prefix), F.lit(" "), name, F.lit(" ("), scope, F.lit(")"))
    sev = F.when(has_value("severity"), F.lower(F.col("severity"))).otherwise(F.lit("error"))
    return top.select(F.col("rank").cast("int"), scope.alias("scope"), title.alias("title"),
                      F.array(F.lit(first_label), F.lit("observability"), sev).alias("labels")).orderBy("rank")


def _na(c: Column) -> Column:
    return F.coalesce(F.nullif(c.cast("string"), F.lit("")), F.lit("N/A"))


def incident_report(top: DataFrame, evidence: DataFrame, policy: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    handoff_enabled: bool = True, max_evidence_chars: int = 6000, table_rows: int = 10) -> DataFrame:
    """Markdown issue body per signal: metadata, the strongest signals, evidence, policy, hand-off, checklist."""
    strongest = top.filter(F.col("rank") <= table_rows)
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(F.col(c), None) for c in (
        "rank", "signal_name", "service", "route", "severity", "anomaly_score", "time_window_start")]), F.lit(" |"))
    table = (strongest.select(F.struct("rank", row.alias("line")).alias("r")).agg(F.sort_array(F.collect_list("r")).alias("rs"))
             .select(F.concat_ws("\n", F.lit("| # | Signal | Service | Route | Severity | Score | Window start |\n|---|---|---|---|---|---|---|"),
                                 F.array_join(F.transform("rs", lambda r: r["line"]), "\n"))).scalar())
    count = top.agg(F.count(F.lit(1))).scalar()
    df = top.join(evidence, "rank", "left").join(policy.select("rank", "target_repo", "handoff_candidate", "action", "reasons"), "rank", "left")
    meta_fields = [("Alert", "alert_name"), ("Signal", "signal_name"), ("Anomaly type", "anomaly_type"), ("Severity", "severity"),
                   ("Service", "service"), ("Route", "route"), ("Error type", "error_type"), ("Error signature", "error_signature"),
                   ("Deployment", "deployment_sha"), ("Deployed at", "deployed_at"), ("Anomaly score", "anomaly_score"),
                   ("Baseline", "baseline"), ("Actual", "actual"), ("Window start", "time_window_start"), ("Window end", "time_window_end")]
    meta = F.concat_ws("\n", *[F.concat(F.lit(f"- **{label}:** "), _na(F.col(c))) for label, c in meta_fields])
    evid = F.substring(F.coalesce(F.col("evidence"), F.lit("N/A")), 1, max_evidence_chars)
    handoff = (F.when(~F.lit(handoff_enabled), F.lit("disabled"))
               .when(F.col("handoff_candidate"), F.lit("eligible for coding-agent hand-off"))
               .otherwise(F.lit("not eligible (issue only)")))
    body = F.concat_ws(
        "\n\n",
        F.lit("## Anomaly incident"),
        meta,
        F.concat(F.lit("**Signals at or above threshold:** "), count.cast("string")),
        F.concat(F.lit("### Strongest signals\n"), table),
        F.concat(F.lit("### Evidence\n"), evid),
        F.concat(F.lit("### Policy\n- **Action:** "), _na(F.col("action")), F.lit("\n- **Target repository:** "), _na(F.col("target_repo")),
                 F.lit("\n- **Reasons:** "), _na(F.array_join(F.col("reasons"), ", "))),
        F.concat(F.lit("### Hand-off\n"), handoff),
        F.lit("### Checklist\n- [ ] Confirm the anomaly against the evidence\n- [ ] Identify the responsible change\n"
              "- [ ] Fix or roll back\n- [ ] Verify the signal clears"),
        F.concat(F.lit("_Detected at "), utc_text(ts_lit(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("._")))
    return df.select(F.col("rank").cast("int"), incident_id().alias("incident_id"), body.alias("body")).orderBy("rank")


def _iso(c: str) -> Column:
    return utc_text(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def _payload_fields() -> list[Column]:
    """camelCase payload keys of one signal; ``dimensions`` becomes a nested object."""
    return [
        F.col("alert_name").alias("alertName"), F.col("severity").alias("severity"), F.col("service").alias("service"),
        F.col("route").alias("route"), F.col("deployment_sha").alias("deploymentSha"), F.col("error_type").alias("errorType"),
        F.col("error_signature").alias("errorSignature"), F.col("signal_name").alias("signalName"),
        F.col("anomaly_score").alias("anomalyScore"), F.col("baseline").alias("baseline"), F.col("actual").alias("actual"),
        F.col("expected").alias("expected"), F.col("anomaly_type").alias("anomalyType"),
        _iso("time_window_start").alias("timeWindowStart"), _iso("time_window_end").alias("timeWindowEnd"),
        F.try_parse_json(F.col("dimensions")).alias("dimensions"),
        F.col("sql_view").alias("sqlView"), F.col("sql_query_ref").alias("sqlQueryRef")]


def incident_payload(top: DataFrame, as_of: datetime = DEFAULT_AS_OF, source: str = "incident-job") -> DataFrame:
    """The camelCase JSON alert payload for the run's incident (rank 1) with all ranked signals.

    ``top`` holds at most ``limit`` signals, so the signal list is bounded.
    """
    one = F.to_json(F.struct(*_payload_fields()), {"ignoreNullFields": "false"})
    all_text = (top.select(F.struct(F.col("rank"), one.alias("j")).alias("r"))
                .agg(F.concat(F.lit("["), F.array_join(F.transform(F.sort_array(F.collect_list("r")), lambda r: r["j"]), ","),
                              F.lit("]")).alias("a"))
                .scalar())
    all_signals = F.parse_json(all_text)
    first = top.filter(F.col("rank") == 1)
    detected = utc_text(ts_lit(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.to_json(F.struct(*_payload_fields(), all_signals.alias("allSignals"), F.lit(source).alias("source"),
                                 detected.alias("detectedAt")), {"ignoreNullFields": "false"})
    return first.select(incident_id().alias("incident_id"), payload.alias("payload"))


def incident_outbox(top: DataFrame, routed: DataFrame, titles: DataFrame, reports: DataFrame, policy: DataFrame,
                    sent: DataFrame, as_of: datetime = DEFAULT_AS_OF, dry_run: bool = False,
                    delivery_configured: bool = True, handoff_enabled: bool = True) -> DataFrame:
    """The dispatch decision for the run's incident; nothing for an incident already created."""
    inc = (top.filter(F.col("rank") == 1).select("rank", incident_id().alias("incident_id"))
           .join(routed.select("rank", "target_repo"), "rank", "left")
           .join(titles.select("rank", "title", "labels"), "rank", "left")
           .join(reports.select("rank", "body"), "rank", "left")
           .join(policy.select("rank", "handoff_candidate"), "rank", "left"))
    created = sent.filter(F.col("status") == "created").select("incident_id")
    fresh = inc.join(created, "incident_id", "left_anti")
    repo = F.col("target_repo")
    status = (F.when(F.lit(dry_run), F.lit("dry_run"))
              .when(~F.lit(delivery_configured), F.lit("skipped_no_delivery"))
              .when(~has_value(repo) | truthy(repo.startswith("<")), F.lit("skipped_no_repo"))
              .otherwise(F.lit("created")))
    handoff = (F.when(F.lit(dry_run), F.lit("dry_run"))
               .when((status == "created") & truthy(F.col("handoff_candidate")) & F.lit(handoff_enabled), F.lit("assigned"))
               .otherwise(F.lit("skipped")))
    return fresh.select("incident_id", "target_repo", "title", "labels", "body", status.alias("status"),
                        handoff.alias("handoff_status"), ts_lit(as_of).alias("created_at"))


def run_summary(top: DataFrame, routed: DataFrame, policy: DataFrame, outbox: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                threshold: float = 1.5) -> DataFrame:
    """One row per run: counts and the top signal, plus what was done with it."""
    first = top.filter(F.col("rank") == 1)
    inc = (first.select("rank", "signal_name", "service", "anomaly_type")
           .join(routed.select("rank", "target_repo"), "rank", "left")
           .join(policy.select("rank", F.col("action").alias("policy_action")), "rank", "left"))
    ob_status = outbox.select("handoff_status").limit(1).scalar()
    created = outbox.agg(F.count_if(F.col("status") == "created") > 0).scalar()
    agg = top.agg(F.count(F.lit(1)).alias("signal_count"), F.max("anomaly_score").alias("max_score"),
                  F.count_if(F.lower(F.col("severity")).isin("critical", "error")).alias("critical_count"))
    processed = F.col("signal_count") > 0

    def pick(c: str) -> Column:
        return F.when(processed, inc.select(c).scalar())
    return agg.select(
        ts_lit(as_of).alias("as_of"), F.lit(float(threshold)).alias("threshold"),
        F.col("signal_count").cast("bigint"), F.col("max_score").cast("double"),
        F.col("critical_count").cast("bigint"),
        pick("signal_name").alias("top_signal"), pick("service").alias("top_service"),
        pick("anomaly_type").alias("top_anomaly_type"), pick("target_repo").alias("target_repo"),
        pick("policy_action").alias("policy_action"), F.when(processed, ob_status).alias("handoff_status"),
        F.coalesce(created, F.lit(False)).alias("issue_created"),
        F.when(processed, F.lit("processed")).otherwise(F.lit("no_anomalies")).alias("outcome"))
