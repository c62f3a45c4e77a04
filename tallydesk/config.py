"""Settings shared by every report: the scope rule, placeholders, zones and service targets."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ServiceThresholds:
    """Service-level thresholds published with every snapshot.

    Resolution time (TMR) in hours, first-response time (TFR) in minutes,
    satisfaction (CSAT) on the 1-5 scale, and two rates in percent.
    """

    tmr_h: int = 24
    tmr_warn_h: int = 18
    tmr_crit_h: int = 36
    tfr_min: int = 30
    tfr_warn_min: int = 15
    csat_excellent: float = 4.8
    csat_good: float = 4.5
    res_rate_ok: int = 95
    survey_rate_ok: int = 15


@dataclass(frozen=True)
class ReportTargets:
    """Management-report targets that are not part of the published thresholds."""

    positive_pct: float = 90.0
    backlog: float = 50.0
    unassigned_pct: float = 0.0


@dataclass(frozen=True)
class ReportConfig:
    """One configuration for a whole reporting run.

    ``excluded_label`` removes conversations from scope when an untrimmed token
    of the label list equals it; ``trim_labels=True`` compares trimmed tokens
    instead, so that ``'a, x'`` is excluded too. ``require_user_sender=True``
    makes first-response candidates also carry ``sender_type = 'User'``.
    """

    excluded_label: str = "finalizar-silencioso"
    system_user_id: int = 1
    bucket_tz: str = "UTC"
    display_tz: str = "America/Sao_Paulo"
    manifest_offset_hours: int = -3
    unassigned_name: str = "Nao atribuido"
    unknown_agent_name: str = "N/A"
    unknown_contact_name: str = "Cliente"
    no_team_name: str = "Sem equipe"
    trim_labels: bool = False
    require_user_sender: bool = False
    thresholds: ServiceThresholds = field(default_factory=ServiceThresholds)
    targets: ReportTargets = field(default_factory=ReportTargets)
    # None leaves lookup joins to Spark's size-based broadcast selection. A
    # number makes a bounded row count decide: lookup tables (users, teams,
    # inboxes) with at most this many rows are broadcast, larger ones shuffled.
    broadcast_max_rows: int | None = None

    def __post_init__(self) -> None:
        if not self.excluded_label:
            raise ValueError("excluded_label must be a non-empty label")


DEFAULT_CONFIG = ReportConfig()
