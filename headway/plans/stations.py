"""Reports on station delays, built from deduplicated bronze events."""

from pyspark.sql import DataFrame, SparkSession

from headway.models import station_model, station_profiles
from headway.operators import station_delays
from headway.operators.station_events import extract_accepted_events, deduplicate_events
from headway.sources.tables import read_table, read_topic


def _build_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate_events(read_table(spark, sf_dir, "bronze_events"))


def station_delay_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate delays by station and hour, with daily, station and network rollups."""
    return station_delays.compute_delay_rollup(_build_silver(spark, sf_dir))


def worst_stations_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean delay on each day."""
    return station_delays.rank_worst_stations(_build_silver(spark, sf_dir))


def station_rolling_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add rolling station features to each event, using only the preceding hour to avoid data leakage."""
    return station_delays.compute_rolling_delay(_build_silver(spark, sf_dir))


def station_delay_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find per-station delay outliers that a single fixed range would miss."""
    return station_delays.find_delay_outliers(_build_silver(spark, sf_dir))


def station_disruption_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each station's severe delays into episodes with a start, end and severity."""
    return station_delays.find_disruption_episodes(_build_silver(spark, sf_dir))


def station_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find name variants that split a station across gold rows and map each to its canonical name."""
    return station_delays.find_name_variants(_build_silver(spark, sf_dir))


def station_delay_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the distribution drift between each station's historical delays and those in the topic."""
    recent_df = deduplicate_events(
        extract_accepted_events(read_topic(spark, sf_dir, "station_messages"))
    )
    return station_delays.compute_delay_drift(_build_silver(spark, sf_dir), recent_df)


def station_adjusted_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each station's delay, adjusted for day and time-of-day effects."""
    return station_profiles.compute_adjusted_delays(_build_silver(spark, sf_dir))


def station_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations into four clusters by the time of day at which their delays peak."""
    return station_profiles.cluster_profiles(
        station_profiles.build_daily_profiles(_build_silver(spark, sf_dir))
    )


def daily_retrain_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest daily retraining of the station model and return its coefficients and error for each day."""
    return station_model.backtest(_build_silver(spark, sf_dir))
