"""Flatten landed fuel-economy responses into typed tables, using each vehicle's latest valid document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    posexplode,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from roadledger.functions.numbers import parse_decimal, parse_integer
from roadledger.schemas import TEXT, VEHICLES, struct
from roadledger.sources.responses import extract_feed_records

_RATING = struct(area=TEXT, standard=TEXT, score=TEXT)


def vehicle_documents(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per vehicle with the raw values of `fields`, or of all fields if none are given."""
    return extract_feed_records(
        responses, VEHICLES, VEHICLES.fields(*fields) if fields else None
    )


def vehicle_table(documents: DataFrame) -> DataFrame:
    """Convert `vehicle_documents` output to typed rows. Invalid numbers become null without affecting other fields."""
    engine = col("engine")
    return documents.select(
        "vehicle_id",
        "make",
        "model",
        parse_integer("year").alias("model_year"),
        "vehicleClass",
        "fuelType",
        parse_integer(engine["cylinders"]).alias("cylinders"),
        parse_decimal(engine["displacement"]).alias("displacement"),
        *(
            parse_decimal(name).alias(name)
            for name in ("cityMpg", "highwayMpg", "combinedMpg")
        ),
    )


def emission_ratings(responses: DataFrame) -> DataFrame:
    """Return one row per vehicle and rating. The feed sends a single rating as an object instead of an array."""
    documents = extract_feed_records(
        responses, VEHICLES, struct(emissions=struct(ratings=VariantType()))
    )
    ratings = col("emissions.ratings")
    single_rating = when(to_json(ratings) != "{}", ratings.try_cast(_RATING))
    ratings_array = coalesce(
        ratings.try_cast(ArrayType(_RATING)), array_compact(array(single_rating))
    )
    return documents.select(
        "vehicle_id", posexplode(ratings_array).alias("position", "rating")
    ).select(
        "vehicle_id",
        "position",
        "rating.area",
        "rating.standard",
        parse_decimal(col("rating.score")).alias("score"),
    )


def economy_trend(responses: DataFrame) -> DataFrame:
    """Compute mean combined MPG by fuel type, class and model year, and its ratio to the previous model year."""
    vehicles = vehicle_documents(
        responses, "fuelType", "vehicleClass", "year", "combinedMpg"
    ).select(
        "fuelType",
        "vehicleClass",
        when(col("year").rlike(r"\A\d{4}\z"), parse_integer("year")).alias(
            "model_year"
        ),
        parse_decimal("combinedMpg").alias("mpg"),
    )
    previous_year_window = (
        Window.partitionBy("fuelType", "vehicleClass")
        .orderBy("model_year")
        .rangeBetween(-1, -1)
    )
    return (
        vehicles.dropna()
        .filter(col("mpg") > 0)
        .groupBy("fuelType", "vehicleClass", "model_year")
        .agg(count("*").alias("vehicles"), avg("mpg").alias("mean_mpg"))
        .withColumn(
            "ratio_to_previous",
            col("mean_mpg") / F.max("mean_mpg").over(previous_year_window),
        )
    )
