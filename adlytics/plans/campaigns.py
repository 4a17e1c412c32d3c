"""Campaign jobs over tracked impressions and clicks in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import campaigns, clicks, identity, lookalike, places, viewing
from adlytics.plans import inputs
from adlytics.plans.profiles import user_profiles
from adlytics.sources import geocode
from adlytics.sources.snapshots import new_run_dir


def _valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.valid_clicks(clicks.judged_clicks(inputs.clicks(spark, data_dir), inputs.impressions(spark, data_dir)))


def click_attribution_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Click rate and cost per campaign; clicks that match no impression go to a quarantine folder with their reason."""
    impressions = inputs.impressions(spark, data_dir)
    judged = clicks.judged_clicks(inputs.clicks(spark, data_dir), impressions)
    path = quarantine_dir or new_run_dir(spark, "rejected_clicks")
    clicks.rejected_clicks(judged).write.mode("errorifexists").parquet(path)
    return clicks.click_attribution(impressions, clicks.valid_clicks(judged))


def click_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaign users had seen last before each click."""
    return clicks.click_paths(inputs.impressions(spark, data_dir), _valid_clicks(spark, data_dir))


def viewing_sessions_job(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Each user's viewing sessions with their length, campaigns, clicks and spend."""
    return viewing.viewing_sessions(inputs.impressions(spark, data_dir), _valid_clicks(spark, data_dir), gap_minutes)


def frequency_cap_job(spark: SparkSession, data_dir: str, cap: int = 3, period_hours: float = 24) -> DataFrame:
    """Users who saw a campaign more often than the cap allows, and what that cost."""
    return viewing.over_frequency_cap(inputs.impressions(spark, data_dir), cap, period_hours)


def campaign_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reached per campaign, with the device IDs of one person merged."""
    people = identity.identity_components(inputs.ad_log(spark, data_dir))
    return campaigns.campaign_reach(inputs.impressions(spark, data_dir), people)


def campaign_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that every two campaigns share."""
    return campaigns.campaign_overlap(inputs.impressions(spark, data_dir))


def price_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price percentiles per campaign, overall and by province."""
    return campaigns.price_ranges(inputs.impressions(spark, data_dir))


def tag_click_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience tags that go with more clicks, per campaign."""
    return campaigns.tag_click_lift(
        inputs.impressions(spark, data_dir), _valid_clicks(spark, data_dir), user_profiles(spark, data_dir)
    )


def lookalike_audience(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """For each campaign, the users most like those who clicked it."""
    seeds = lookalike.campaign_seeds(inputs.impressions(spark, data_dir), inputs.clicks(spark, data_dir))
    return lookalike.lookalike_audience(user_profiles(spark, data_dir), seeds, n)


def business_area_tags(spark: SparkSession, data_dir: str, max_km: float = 20.0) -> DataFrame:
    """Events tagged with the business areas at the nearest reverse-geocoded place."""
    responses = geocode.successful_responses(inputs.geocode_lines(spark, data_dir))
    areas = places.area_places(geocode.poi_explode(responses, with_location=True))
    return places.business_area_tags(inputs.ad_log(spark, data_dir), areas, max_km)
