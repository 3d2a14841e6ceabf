"""Episodes, origins of errors, recovery and releases on planted rows (all made up for the tests)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from logscope.operators import episodes, signals
from logscope.operators.incidents import incident_id
from logscope.schema import SENT_INCIDENTS_SCHEMA, SIGNAL_SCHEMA
from tests.builders import T, failed_request, frame, incident_rows, request, row


def minutes(n: float) -> timedelta:
    return timedelta(minutes=n)


def signal(spark, rows: list[dict]):
    empty = {f.name: None for f in SIGNAL_SCHEMA.fields}
    rows = [empty | r | {"time_window_end": r["time_window_start"] + minutes(5)} for r in rows]
    as_of = [r.pop("as_of", T) for r in rows]
    schema = f"as_of timestamp, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in SIGNAL_SCHEMA.fields)}"
    return spark.createDataFrame([(t, *[r[f.name] for f in SIGNAL_SCHEMA.fields]) for t, r in zip(as_of, rows)], schema)


def test_a_lasting_fault_is_one_episode(spark):
    def seen(start: float, at: float, score: float = 2.0, severity: str = "warning", **scope) -> dict:
        return {"signal_name": "s", "time_window_start": T + minutes(start), "as_of": T + minutes(at), "anomaly_score": score, "severity": severity, **scope}

    found = episodes.incident_episodes(signal(spark, [
        seen(0, 5, service="a"), seen(0, 10, service="a"), seen(15, 20, 9.0, "critical", service="a"), seen(10, 20, 3.0, "error", service="a"),
        seen(31, 35, service="a"),  # 16 minutes after the last one
        seen(0, 5), seen(5, 10)]))  # without a service
    got = sorted((r.service or "", (r.started_at - r.first_detected_at).total_seconds() / 60, r.bins, r.evaluations, r.peak_score, r.severity,
                  (r.ended_at - r.started_at).total_seconds() / 60) for r in found.collect())
    assert got == [("", -5, 2, 2, 2.0, "warning", 10), ("a", -5, 3, 3, 9.0, "critical", 20), ("a", -4, 1, 1, 2.0, "warning", 5)]


def deployment(at, sha, service="backend"):
    return row(at, service=service, event_type="deployment", deployment_sha=sha, severity="INFO")


def test_origin_is_the_deployment_live_at_the_first_error(spark):
    logs = frame(spark, [
        deployment(T, "b1"), deployment(T + minutes(1), "b1"), deployment(T + minutes(60), "b2"), deployment(T + minutes(60), "b3"),
        deployment(T + minutes(5), ""), deployment(T, "other", "web"),
        failed_request(T - minutes(1), route="/old"), failed_request(T + minutes(70), route="/old"), failed_request(T, route="/same"),
        failed_request(T + minutes(59), route="/x"), failed_request(T + minutes(61), route="/y", deployment_sha="b1"),
        row(T, service="none", severity="CRITICAL", error_signature="E:x"), row(T, service="backend", severity="error", error_signature="E:case")])
    found = {r.error_signature: (r.occurrences, r.deployment_sha) for r in episodes.error_origins(logs).collect()}
    assert found == {"TimeoutError:/old": (2, None), "TimeoutError:/same": (1, "b1"), "TimeoutError:/x": (1, "b1"),
                     "TimeoutError:/y": (1, "b3"), "E:x": (1, None)}


def test_releases_are_compared_with_the_one_before(spark):
    logs = frame(spark, [
        deployment(T, "b1"), deployment(T + minutes(60), "b2"), deployment(T + minutes(90), "b3"),
        request(T - minutes(1)), request(T, duration=100.0), request(T + minutes(59), duration=200.0, deployment_sha="b2"), request(T + minutes(2), duration=-1.0),
        failed_request(T + minutes(60), duration=400.0), request(T + minutes(61), duration=None)])
    found = {r.deployment_sha: r for r in episodes.release_scorecard(logs).collect()}
    one, two, three = (found[f"b{i}"] for i in (1, 2, 3))
    assert (one.requests, one.error_rate, one.p95_duration_ms, one.previous_sha, one.error_rate_change, one.new_signatures) == (3, 0.0, 195.0, None, None, 0)
    assert (two.requests, two.error_rate, two.p95_change, two.previous_sha, two.error_rate_change, two.new_signatures) == (2, 0.5, 205.0, "b1", 0.5, 1)
    assert (three.requests, three.error_rate, three.p95_duration_ms, three.error_rate_change, three.replaced_at) == (0, None, None, None, None)
    assert two.replaced_at == three.deployed_at


def test_recovery_matches_incidents_without_their_time(spark):
    found = signal(spark, [{"signal_name": "spike", "service": "a", "route": "/x:y", "time_window_start": T - minutes(m), "anomaly_score": s}
                           for m, s in ((10, 4.0), (5, 2.0))])
    current = found.select(incident_id()).first()[0]
    earlier = current[:-12] + "202401010000"
    sent = spark.createDataFrame([
        (earlier, "r", "created", 7, T - minutes(90)), (earlier, "r", "created", None, T - minutes(95)), (earlier, "r", "failed", 9, T - minutes(99)),
        ("spike:b:/z:202401010000", "r", "created", 8, T), (current[:-13], "r", "created", 1, T), (current, "r", "created", 2, T + minutes(1))], SENT_INCIDENTS_SCHEMA)
    got = {r.incident_id: (r.issue_number, r.state, r.current_score) for r in episodes.incident_recovery(found, sent, T).collect()}
    assert got == {earlier: (7, "firing", 4.0), "spike:b:/z:202401010000": (8, "recovered", None), current[:-13]: (1, "recovered", None)}


def test_scores_of_any_series(spark):
    """Two routes in one bin are two values of their key; a shift or a positive factor changes no score."""
    def series(factor: float = 1.0, shift: float = 0.0):
        values = [("a", 60, 1.0), ("a", 60, 3.0), ("a", 30, 2.0), ("a", 5, 6.0), ("a", 5, None), ("flat", 60, 1.0), ("flat", 30, 1.0), ("flat", 5, 9.0),
                  ("one", 60, 1.0), ("one", 5, 9.0), (None, 60, 1.0), (None, 30, 2.0), (None, 5, 3.0)]
        return spark.createDataFrame([(k, T - minutes(m), None if v is None else v * factor + shift) for k, m, v in values], "k string, time_bin timestamp, metric double")

    for changed in (series(), series(3.0, 10.0)):
        rows = signals.zscore_series(changed, ["k"], T).collect()
        assert [(r.k, round(r.zscore, 9)) for r in rows] == [("a", 4.0)]


def test_detector_views_hold_all_signals(spark):
    names = signals.register_detector_views(frame(spark, incident_rows()), T, prefix="seen_")
    found = {r.view_name: r for r in signals.view_summary(spark, names).collect()}
    whole = found.pop("seen_anomaly_signals")
    assert len(found) == 6 and sum(r.signal_count for r in found.values()) == whole.signal_count == 6
    assert whole.top_score == max(r.top_score for r in found.values())
    signals.register_detector_views(frame(spark, incident_rows()), T + timedelta(days=30), prefix="seen_")
    assert spark.table("seen_anomaly_signals").agg(F.max("anomaly_score")).first()[0] is None


def test_thresholds_count_incidents_once(spark):
    def seen(at: float, score: float, start: float = 0, service: str = "a") -> dict:
        return {"signal_name": "s", "time_window_start": T + minutes(start), "as_of": T + minutes(at), "anomaly_score": score, "service": service}

    found = signal(spark, [seen(5, 4.0), seen(5, 2.0, service="b"), seen(10, 4.0), seen(15, 2.0, 10), seen(20, 3.0, 15, "b")])
    got = [tuple(r) for r in episodes.threshold_tuning(found, (1.5, 3.0, 9.0)).collect()]
    assert got == [(1.5, 5, 4, 3, 2), (3.0, 3, 3, 2, 2), (9.0, 0, 0, 0, 0)]
