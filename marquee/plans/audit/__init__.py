"""Reports over the audit log: per-run outcome, per-stage timing and failures that were masked."""

from marquee.plans.audit.reports import etl_run_report, masked_failures, stage_duration_stats

__all__ = ["etl_run_report", "masked_failures", "stage_duration_stats"]
