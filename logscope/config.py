"""Settings shared by the operators.

Every window, threshold and limit an operator uses is a keyword argument with
the production default; the few values that several operators share live in
``Settings`` so a deployment can override them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Default evaluation time of the shipped jobs (UTC).
DEFAULT_AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

# Severity levels a log record may carry.
SEVERITY_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
# Severities that make a record an error.
ERROR_SEVERITIES = ("ERROR", "CRITICAL")
# Forwarder event types that prove the forwarder is alive.
HEALTHY_FORWARDER_EVENTS = ("forwarder_start", "batch_sent", "batch_acked", "health_check", "ready_check")
# Forwarder event types that report a lost or delayed batch.
FAILED_FORWARDER_EVENTS = ("message_skipped", "batch_retry", "batch_nack", "batch_failed")


@dataclass(frozen=True)
class Settings:
    """Deployment settings.

    ``log_date_slack_days`` adds a ``log_date`` partition bound to every
    time-windowed scan (the window's dates widened by that many days). Leave it
    ``None`` for tables whose ``log_date`` may disagree with the ingest time;
    tables written by :func:`logscope.sources.tables.append_logs` derive it
    from the ingest time, so ``0`` is safe for them and prunes partitions.
    """

    frontend_service: str = "frontend"
    forwarder_service: str = "log-forwarder"
    log_date_slack_days: int | None = None
    extra: dict = field(default_factory=dict)


DEFAULT_SETTINGS = Settings()
