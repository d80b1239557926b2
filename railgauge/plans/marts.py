"""Publish the marts from the stored silver and gold tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railgauge.marts.cities import (
    roll_up_disruptions,
    score_spikes,
    build_weekly_profile,
)
from railgauge.marts.co_disruption import count_shared_hours
from railgauge.marts.episodes import (
    compute_failure_intervals,
    find_episodes,
    estimate_recovery_curve,
)
from railgauge.marts.forecasts import (
    compute_errors_by_lead,
    score_heavy_rain_forecasts,
    trace_revisions,
)
from railgauge.marts.line_groups import group_lines
from railgauge.marts.lines import (
    compute_daily_reliability,
    build_line_dimension,
    find_service_spans,
    rank_most_disrupted_lines,
)
from railgauge.marts.notices import compute_lead_times, reconcile_notices
from railgauge.marts.reasons import find_frequent_reasons, compute_term_rain_lift
from railgauge.marts.severity import (
    project_severities,
    compute_transition_probabilities,
)
from railgauge.marts.weather import fill_gaps, summarise_days
from railgauge.marts.weather_impact import (
    compute_excess_rain_disruption,
    compute_lag_correlations,
    compute_rain_spell_impact,
    compute_rates_by_band,
    compute_rates_by_conditions,
)
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.joins import with_weather
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.storage.gold import GoldZone
from railgauge.storage.reports import publish
from railgauge.storage.silver import SilverZone


class MartInputs:
    """Input tables for the marts. Each table's files are listed lazily, on first access."""

    def __init__(
        self, silver: SilverZone, gold: GoldZone, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.silver = silver
        self.gold = gold
        self.rules = rules

    @cached_property
    def statuses(self) -> DataFrame:
        return self.silver.status.read()

    @cached_property
    def notices(self) -> DataFrame:
        return drop_invalid_timestamps(self.silver.notices.read()).filter("is_valid")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self.silver.weather.read().dropDuplicates(["snapshot_id", "position"])

    @cached_property
    def archive(self) -> DataFrame:
        return self.silver.weather_archive.read()

    @cached_property
    def line_hours(self) -> DataFrame:
        return self.gold.line_hours.read()

    @cached_property
    def weather_hours(self) -> DataFrame:
        return self.gold.weather_hours.read()

    @cached_property
    def status_weather(self) -> DataFrame:
        return with_weather(self.line_hours, self.weather_hours, self.rules)

    @cached_property
    def episodes(self) -> DataFrame:
        return find_episodes(self.line_hours)


MARTS: dict[str, Callable[[MartInputs], DataFrame]] = {
    # Lines and cities
    "disruption_episodes": lambda t: t.episodes,
    "disruption_rollup": lambda t: roll_up_disruptions(t.line_hours),
    "disruption_spikes": lambda t: score_spikes(t.line_hours),
    "disruption_week_profile": lambda t: build_weekly_profile(t.line_hours, t.rules),
    "episode_recovery_curve": lambda t: estimate_recovery_curve(t.episodes),
    "line_co_disruption": lambda t: count_shared_hours(t.episodes),
    "line_daily_reliability": lambda t: compute_daily_reliability(t.statuses),
    "line_disruption_groups": lambda t: group_lines(t.line_hours),
    "line_failure_intervals": lambda t: compute_failure_intervals(t.line_hours),
    "line_name_history": lambda t: build_line_dimension(t.statuses),
    "line_service_spans": lambda t: find_service_spans(t.line_hours),
    "severity_outlook": lambda t: project_severities(t.line_hours),
    "severity_transitions": lambda t: compute_transition_probabilities(t.line_hours),
    "worst_lines_weekly": lambda t: rank_most_disrupted_lines(t.line_hours),
    # Notices and reasons
    "frequent_reasons": lambda t: find_frequent_reasons(t.statuses),
    "notice_lead_times": lambda t: compute_lead_times(t.episodes, t.notices),
    "notice_status_reconciliation": lambda t: reconcile_notices(
        t.line_hours, t.notices
    ),
    "reason_terms_in_rain": lambda t: compute_term_rain_lift(
        t.statuses, t.weather_hours
    ),
    # Weather and forecasts
    "forecast_error_by_lead": lambda t: compute_errors_by_lead(t.forecasts, t.archive),
    "forecast_revisions": lambda t: trace_revisions(t.forecasts),
    "heavy_rain_forecast_skill": lambda t: score_heavy_rain_forecasts(
        t.forecasts, t.archive
    ),
    "weather_daily_summary": lambda t: summarise_days(t.weather_hours, t.rules),
    "weather_gap_fill": lambda t: fill_gaps(t.weather_hours),
    # Weather impact on lines
    "disruption_by_weather_band": lambda t: compute_rates_by_band(
        t.line_hours, t.weather_hours
    ),
    "disruption_rate_by_conditions": lambda t: compute_rates_by_conditions(
        t.status_weather
    ),
    "heavy_rain_spell_impact": lambda t: compute_rain_spell_impact(
        t.line_hours, t.weather_hours
    ),
    "rain_attributable_disruption": lambda t: compute_excess_rain_disruption(
        t.status_weather
    ),
    "status_weather_hourly": lambda t: t.status_weather,
    "weather_lag_correlation": lambda t: compute_lag_correlations(
        t.line_hours, t.weather_hours
    ),
}


def publish_marts(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    names: Iterable[str] = tuple(MARTS),
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Overwrite the named marts under the gold root and return their paths."""
    gold = GoldZone.existing(spark, gold_root)
    inputs = MartInputs(SilverZone.existing(spark, silver_root), gold, rules)
    return publish(spark, gold.marts_root, names, lambda name: MARTS[name](inputs))
