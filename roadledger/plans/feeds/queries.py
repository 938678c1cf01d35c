"""Reports on the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.feeds.fields import profile_delivered_fields
from roadledger.schemas import OTHER_FIELDS, STATION, STATIONS, struct
from roadledger.sources.responses import extract_feed_records
from roadledger.sources.tables import read_responses, read_table


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each feed to catch schema drift before it breaks a job."""
    return profile_delivered_fields(read_responses(spark, data_dir))


def delivered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed station records with one column per documented key and all other keys in a map."""
    return extract_feed_records(
        read_table(spark, data_dir, STATIONS.table),
        STATIONS,
        struct(STATION, OTHER_FIELDS),
    )
