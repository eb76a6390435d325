"""Every job of the library by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climaledger.plans import (analysis, deliveries, holidays, observations, panel, publish,
                               raw_deliveries, report, revenue, seasons, stations,
                               trends, variance)
from climaledger.streaming import ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "discover_station_files": observations.discover_station_files,
    "typed_observations": observations.typed_observations,
    "geo_first_record": observations.geo_first_records,
    "station_relocations": observations.station_relocations,
    "station_observations": observations.station_observations,
    "weather_panel": panel.weather_panel,
    "weather_panel_own_range": panel.weather_panel_own_range,
    "panel_completeness": panel.panel_completeness,
    "monthly_station_means": panel.monthly_station_means,
    "daily_mean_temperature": panel.daily_mean_temperature,
    "daily_mean_all": panel.daily_mean_all,
    "state_daily_mean": panel.state_daily_mean,
    "revenue_series": revenue.revenue_series,
    "raw_weather_panel": raw_deliveries.raw_weather_panel,
    "raw_revenue_series": raw_deliveries.raw_revenue_series,
    "raw_station_catalogue": raw_deliveries.raw_station_catalogue,
    "revenue_completeness": revenue.revenue_completeness,
    "season_revenue_share": revenue.season_revenue_share,
    "temperature_vs_revenue": analysis.temperature_vs_revenue,
    "preview_rows": analysis.preview_rows,
    "revenue_temperature_long": analysis.revenue_temperature_long,
    "cross_correlation": analysis.cross_correlation,
    "lag_analysis": analysis.lag_analysis,
    "lag_analysis_monthly_mean": analysis.lag_analysis_monthly_mean,
    "monthly_weather_vs_revenue": analysis.monthly_weather_vs_revenue,
    "measure_lag_sweep": analysis.measure_lag_sweep,
    "state_lag_analysis": analysis.state_lag_analysis,
    "driver_ranking": analysis.driver_ranking,
    "driver_ranking_by_abs": analysis.driver_ranking_by_abs,
    "category_driver_ranking": analysis.category_driver_ranking,
    "correlation_matrix": analysis.campsite_matrix,
    "resolve_pages": holidays.resolve_pages,
    "holiday_page_errors": holidays.holiday_page_errors,
    "extract_html_tables": holidays.extract_html_tables,
    "extract_first_table": holidays.extract_first_table,
    "explode_periods": holidays.explode_periods,
    "school_holidays": publish.school_holidays,
    "school_holidays_corrected": holidays.school_holidays_corrected,
    "school_holiday_days": holidays.school_holiday_days,
    "station_catalogue": stations.station_catalogue,
    "enriched_weather": stations.enriched_weather,
    "school_holiday_flag": stations.school_holiday_flag,
    "observation_quarantine": publish.observation_quarantine,
    "observation_upsert": deliveries.observation_upsert,
    "delivery_revisions": deliveries.delivery_revisions,
    "delivery_lateness": deliveries.delivery_lateness,
    "stream_observation_ingest": ingest.stream_observation_ingest,
    "stream_daily_mean_temperature": ingest.stream_daily_mean_temperature,
    "publish_datasets": publish.publish_datasets,
    "adjusted_variance_explained": variance.adjusted_variance_explained,
    "holiday_manifest": holidays.holiday_manifest,
    "revenue_decomposition": seasons.revenue_decomposition,
    "school_holiday_revenue": seasons.school_holiday_revenue,
    "campsite_report": report.campsite_report,
    "weather_cube": report.weather_cube,
    "climate_trends": trends.climate_trends,
}
