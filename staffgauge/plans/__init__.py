"""End-to-end plans: the staffing model and the runnable jobs built on it."""

from staffgauge.plans.model import StaffingModel

__all__ = ["StaffingModel"]
