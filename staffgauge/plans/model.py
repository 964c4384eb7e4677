"""The staffing model: every stage of the analysis wired together, each built once.

Stages that do not depend on a task pattern (clean entries, summaries, scores,
ranks, forecast) are built once, stored as replaceable stages and reused by any
number of staffing searches.  Storing them cuts the lineage, so later plans stay
small and a lost executor only recomputes from the nearest stored stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgauge.config import DEFAULT, Config
from staffgauge.functions.joins import bounded_broadcast
from staffgauge.operators import availability as av
from staffgauge.operators import concentration as cc
from staffgauge.operators import expertise as ex
from staffgauge.operators import matching as mt
from staffgauge.operators import prepare as pr
from staffgauge.operators import summaries as sm
from staffgauge.operators.requests import pattern_tasks
from staffgauge.sources.stages import StageStore


def stage(name: str, *keys: str) -> Callable[[Callable[[StaffingModel], DataFrame]], cached_property]:
    """A result that a model builds once and keeps, or reads where its store has it already."""

    def property_of(build: Callable[[StaffingModel], DataFrame]) -> cached_property:
        @wraps(build)
        def kept(self: StaffingModel) -> DataFrame:
            return self._keep(build, name, keys)

        return cached_property(kept)

    return property_of


class StaffingModel:
    """Profiles of work and people from raw timesheets, and recommendations from them.

    ``entries`` has the time-entry columns (associate, task_date, project,
    work_type, hours), ``lookup`` maps task_type to task.  With ``store`` set,
    each stage is written as a stored stage and read back; otherwise stages are
    persisted.  ``keep`` names further entry columns that clean entries carry.
    """

    def __init__(
        self,
        entries: DataFrame,
        lookup: DataFrame,
        cfg: Config = DEFAULT,
        store: StageStore | None = None,
        date_format: str | None = None,
        keep: Sequence[str] = (),
    ):
        self.keep = tuple(keep)
        self.entries = entries
        self.lookup = lookup
        self.cfg = cfg
        self.store = store
        self.date_format = date_format
        self._persisted: list[DataFrame] = []

    # -- storage -------------------------------------------------------------
    def _keep(
        self, build: Callable[[StaffingModel], DataFrame], name: str, keys: tuple[str, ...]
    ) -> DataFrame:
        if self.store is not None:
            stored = self.store.reusable(name)
            return self.store.write(build(self), name, keys=keys) if stored is None else stored
        kept = build(self).persist()
        self._persisted.append(kept)
        return kept

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- profile the work ----------------------------------------------------
    @cached_property
    def period(self) -> DataFrame:
        c = self.cfg
        return pr.canonical_labels(
            pr.entries_in_period(self.entries, c.start, c.end, c.marker, self.date_format)
        )

    @cached_property
    def last_entry(self) -> DataFrame:
        return pr.associate_last_entry(self.period, self.cfg.lookback_months)

    @stage("clean_entries", "associate", "work_type")
    def clean(self) -> DataFrame:
        c = self.cfg
        period = pr.entries_in_period(self.entries, c.start, c.end, c.marker, self.date_format, self.keep)
        return pr.clean_entries_from_period(period, pr.canonical_lookup(self.lookup), c, self.keep)

    @stage("task_worktype_summary", "task")
    def task_summary(self) -> DataFrame:
        return sm.task_worktype_summary(self.clean, self.cfg.p)

    @stage("worktype_summary", "work_type")
    def worktype_summary(self) -> DataFrame:
        return sm.worktype_summary(self.clean, self.cfg.p)

    @stage("task_worktype_shares", "task")
    def shares(self) -> DataFrame:
        return cc.task_worktype_shares(self.task_summary)

    @stage("task_hhi", "task")
    def task_hhi(self) -> DataFrame:
        return cc.task_hhi(self.shares, self.cfg.bands)

    @stage("task_composite_hhi", "task")
    def task_scores(self) -> DataFrame:
        return cc.task_composite_hhi(self.task_summary, self.task_hhi, self.cfg.share_mode)

    @stage("worktype_composite_hhi", "work_type")
    def worktype_scores(self) -> DataFrame:
        return cc.worktype_composite_hhi(self.task_summary, self.cfg.share_mode)

    # -- profile the people --------------------------------------------------
    @stage("associate_skill_rank", "associate", "skill_rank")
    def skills(self) -> DataFrame:
        return ex.associate_skill_rank(self.clean, bounded_broadcast(self.worktype_scores))

    @stage("associate_task_rank", "associate", "task_rank")
    def task_ranks(self) -> DataFrame:
        return ex.associate_task_rank(self.clean, bounded_broadcast(self.task_scores))

    @cached_property
    def mix(self) -> DataFrame:
        return av.recent_work_mix(self.clean)

    @stage("remaining_hours", "associate")
    def remaining(self) -> DataFrame:
        return av.remaining_hours(self.clean, self.mix, bounded_broadcast(self.worktype_summary))

    @cached_property
    def breadth(self) -> DataFrame:
        return av.associate_task_breadth(self.clean)

    @stage("availability_forecast", "associate")
    def forecast(self) -> DataFrame:
        return av.availability_forecast(self.remaining, self.breadth, self.cfg.hours_per_week)

    # -- staff a task --------------------------------------------------------
    def key_worktypes(self, pattern: str) -> DataFrame:
        return mt.task_key_worktypes(self.task_summary, pattern)

    def qualified(self, pattern: str) -> DataFrame:
        return mt.qualified_associates(
            self.key_worktypes(pattern), bounded_broadcast(self.worktype_summary), self.skills, self.cfg.top_n
        )

    def available(self, pattern: str) -> DataFrame:
        return mt.available_associates(self.qualified(pattern), self.forecast)

    def recommend(self, pattern: str) -> DataFrame:
        """People most skilled at and most available for each work type the task needs."""
        return mt.recommend_associates(self.available(pattern), self.cfg.skip_types)

    @stage("recommendations_by_work_type", "work_type")
    def recommendations_by_work_type(self) -> DataFrame:
        """Recommendations for every work type, independent of any pattern; built once."""
        return mt.recommend_for_work_types(
            self.worktype_summary, self.skills, self.forecast, self.cfg.top_n, self.cfg.skip_types
        )

    def recommend_many(self, requests: DataFrame) -> DataFrame:
        """Recommendations for many requests at once, one row per (request_id, work_type, associate).

        Each distinct pattern is matched once against the distinct tasks of the
        summary (a small broadcast side); each request then picks up the
        per-work-type recommendations of the work types its tasks need.
        """
        tasks = self.task_summary.select("task", "work_type").where(F.col("task").isNotNull())
        needed = pattern_tasks(requests, tasks).join(tasks, "task", "inner").select("task_pattern", "work_type").distinct()
        per_request = requests.select("request_id", "task_pattern").join(needed, "task_pattern", "inner")
        return per_request.join(self.recommendations_by_work_type, "work_type", "inner").select(
            "request_id", "work_type", "associate", "skill_rank", "weeks_until_free", "status"
        )
