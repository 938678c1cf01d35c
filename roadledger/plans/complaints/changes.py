"""Change detection for complaints across pulls, and incremental updates of stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    isnull,
    lag,
    lit,
    sha2,
    stack,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from roadledger.functions.series import changed_fields
from roadledger.operators.dedup import first_per_key
from roadledger.operators.filters import require_not_null
from roadledger.operators.lookup import join_lookup
from roadledger.operators.pulls import latest_first_order, get_first_records_per_pull
from roadledger.plans.complaints.current import (
    PRODUCT,
    get_latest_complaints,
    explode_components,
    explode_products,
    distinct_products,
)
from roadledger.schemas import COMPLAINT, COMPLAINTS, DATE, LONG, TEXT, struct

_FIELDS = [name for name in COMPLAINT.names if name != "odiNumber"]
_PRODUCT = struct(**dict.fromkeys(PRODUCT, TEXT))

COMPONENT_COUNTS = struct(_PRODUCT, component=TEXT, complaints=LONG)
# The version of a complaint that is included in the component counts.
COUNTED_VERSION_SCHEMA = struct(
    odiNumber=LONG,
    pulled_on=DATE,
    record_no=LONG,
    products=ArrayType(_PRODUCT),
    components=TEXT,
)


def find_amendments(records: DataFrame) -> DataFrame:
    """Return each pull in which a complaint differs from its previous version, with the `changed_fields`."""
    # Replace the summary with its hash, since it accounts for most of a record's size.
    versions_df = get_first_records_per_pull(
        records.withColumn("summary", sha2("summary", 256)), "odiNumber", *_FIELDS
    )
    history_window = Window.partitionBy("odiNumber").orderBy("pulled_on")
    diff_df = versions_df.select(
        "odiNumber",
        "pulled_on",
        lag("pulled_on").over(history_window).alias("previous_listing"),
        changed_fields(_FIELDS, history_window).alias("changed_fields"),
    )
    return diff_df.filter(
        col("previous_listing").isNotNull() & (col("changed_fields") != "")
    )


def find_withdrawals(records: DataFrame) -> DataFrame:
    """Find complaints that no longer appear in later responses to the same request.

    A pull can miss an entire request, which does not imply a withdrawal. `missing_since` is therefore the
    first later pull with a record for any request that returned the complaint when it was last seen. That
    request is included in the output, with ties broken by the lowest request key.
    """
    request_cols = COMPLAINTS.request_fields.names
    last_seen = col("pulled_on")
    by_complaint_request = require_not_null(records, ["odiNumber"]).groupBy(
        "odiNumber", *request_cols
    )
    request_pulls_df = (
        require_not_null(records, request_cols)
        .groupBy(*request_cols)
        .agg(collect_set("pulled_on").alias("answered_in"))
    )
    last_seen_df = by_complaint_request.agg(F.max("pulled_on").alias("pulled_on"))
    missing_since = array_min(
        F.filter("answered_in", lambda pull: pull > last_seen)
    ).alias("missing_since")
    candidates_df = join_lookup(
        last_seen_df, request_pulls_df, request_cols, "odiNumber", sized_by=records
    ).select("odiNumber", *request_cols, last_seen.alias("last_listed"), missing_since)
    sort_key = F.struct(
        -unix_date("last_listed"),
        isnull("missing_since"),
        "missing_since",
        *request_cols,
    )
    return first_per_key(candidates_df, ["odiNumber"], sort_key).filter(
        col("missing_since").isNotNull()
    )


def build_initial_master(records: DataFrame) -> DataFrame:
    """Build the master table from archived pulls, with all fields of each complaint's latest version."""
    return get_latest_complaints(records, *_FIELDS).select(
        *COMPLAINT.names, lit("inserted").alias("outcome")
    )


def upsert_landed_pull(master_df: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Upsert a landed pull into the master table, using the pull's first record for each complaint.

    `outcome` indicates whether a complaint was `inserted`, `updated`, `unchanged` or, if absent from the pull,
    `retained`.
    """
    payload = F.struct(*_FIELDS)
    arrival_order = F.struct("request_id", "position").alias("arrival")
    incoming_df = require_not_null(landed_records, ["odiNumber"]).select(
        "odiNumber", arrival_order, payload.alias("new")
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        master_df.select("odiNumber", payload.alias("old"))
        .join(first_per_key(incoming_df, ["odiNumber"], "arrival"), "odiNumber", "full")
        .select(
            "odiNumber", coalesce(new, old).alias("merged"), outcome.alias("outcome")
        )
        .select("odiNumber", "merged.*", "outcome")
    )


def get_old_and_new_versions(counted_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return each complaint's `old` counted version, if any, and its `new` version after merging in `records`."""
    incoming_df = get_latest_complaints(
        records, distinct_products(PRODUCT), "components"
    )
    version = F.struct("pulled_on", "record_no", "products", "components")
    old_df, new_df = (
        side_df.select(
            "odiNumber", version.alias(name), latest_first_order().alias(f"{name}_rank")
        )
        for name, side_df in (("old", counted_df), ("new", incoming_df))
    )
    supersedes_old = col("old").isNull() | (col("new_rank") < col("old_rank"))
    current_version = when(supersedes_old, col("new")).otherwise(col("old"))
    return old_df.join(new_df, "odiNumber", "full").select(
        "odiNumber", "old", current_version.alias("new")
    )


def compute_count_deltas(versions_df: DataFrame) -> DataFrame:
    """Return component count deltas for changed complaints: -1 for the `old` version and +1 for the `new`."""
    old, new = col("old"), col("new")
    is_unchanged = old["products"].eqNullSafe(new["products"]) & old[
        "components"
    ].eqNullSafe(new["components"])
    signed_versions = stack(lit(2), old, lit(-1), new, lit(1)).alias(
        "version", "complaints"
    )
    deltas_df = (
        versions_df.filter(~is_unchanged)
        .select(signed_versions)
        .select("version.products", "version.components", "complaints")
    )
    return explode_products(explode_components(deltas_df)).select(
        *COMPONENT_COUNTS.names
    )
