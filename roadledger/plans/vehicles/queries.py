"""Fuel-economy reports computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.vehicles import economy
from roadledger.sources.tables import read_table


def vehicle_emissions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each vehicle's emission ratings into one row per rating."""
    return economy.emission_ratings(read_table(spark, data_dir, "vehicle_responses"))


def fuel_economy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuel-economy trend across model years for each fuel type and vehicle class."""
    return economy.economy_trend(read_table(spark, data_dir, "vehicle_responses"))
