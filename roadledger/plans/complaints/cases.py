"""Record linkage for complaints that report the same incident under different ODI numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha2,
    unhex,
    when,
)

from roadledger.functions.dates import parse_us_date
from roadledger.operators.graph import connected_components
from roadledger.operators.lookup import join_lookup
from roadledger.plans.complaints.current import get_latest_complaints
from roadledger.workspace import materialize


def _incident_key() -> Column:
    incident_date = parse_us_date("dateOfIncident").cast("string")
    return when(col("vin") != "", concat(incident_date, "vin"))


def _summary_hash(min_length: int) -> Column:
    """Hash the manufacturer and full summary with SHA-256 to avoid shuffling long strings."""
    hash_input = concat(
        length("manufacturer").cast("string"), lit(":"), "manufacturer", "summary"
    )
    return when(length("summary") >= min_length, unhex(sha2(hash_input, 256)))


def assign_case_ids(records: DataFrame, min_summary_length: int = 80) -> DataFrame:
    """Assign each complaint a `case_id` and `case_size`.

    Complaints are linked if they share a VIN and incident date, or a manufacturer and a summary
    too long to be boilerplate. A case is a connected component of these links.

    Complaints that share a match key are never joined pairwise. Each maps to the lowest `odiNumber` for that
    key, and only complaints whose two match keys map to different numbers add an edge to the graph.
    """
    match_keys = {
        "incident": _incident_key(),
        "account": _summary_hash(min_summary_length),
    }
    complaints_df = get_latest_complaints(
        records, *(expr.alias(key) for key, expr in match_keys.items())
    )
    complaints_df = linked_df = materialize(
        complaints_df.select("odiNumber", *match_keys)
    )
    for key in match_keys:
        shared_keys_df = (
            complaints_df.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("odiNumber").alias(f"first_{key}"), count("*").alias("sharers"))
            .filter(col("sharers") > 1)
        )
        linked_df = join_lookup(
            linked_df,
            shared_keys_df.drop("sharers"),
            [key],
            "odiNumber",
            sized_by=complaints_df,
        )
    node = coalesce("first_incident", "first_account", "odiNumber")
    linked_df = materialize(
        linked_df.select("odiNumber", node.alias("node"), "first_account")
    )

    nodes_df = linked_df.groupBy("node").agg(count("*").alias("weight"))
    cases_df = connected_components(
        nodes_df,
        linked_df.select(col("node").alias("a"), col("first_account").alias("b")),
    )
    return join_lookup(linked_df, cases_df, ["node"], "odiNumber").select(
        "odiNumber", col("component").alias("case_id"), col("size").alias("case_size")
    )
