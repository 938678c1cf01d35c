"""Schemas for the three feeds and for their record, response and count tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
# Enough precision to encode a landed record's request ID and its position in the response.
RECORD_NO = DecimalType(29, 0)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Station fields required by the cleaning step.
STATION_CORE = struct(
    id=LONG,
    fuel_type_code=TEXT,
    country=TEXT,
    state=TEXT,
    city=TEXT,
    access_code=TEXT,
    access_days_time=TEXT,
    date_last_confirmed=TEXT,
    open_date=TEXT,
    updated_at=TEXT,
    ev_level2_evse_num=DOUBLE,
    ev_workplace_charging=FLAG,
    ev_network=TEXT,
    ev_network_web=TEXT,
    station_phone=TEXT,
    ev_connector_types=ArrayType(TEXT),
)

# Station fields that pass through the cleaning step unless they are mostly empty.
STATION_EXTRA = struct(
    station_name=TEXT,
    street_address=TEXT,
    zip=TEXT,
    status_code=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ev_dc_fast_num=LONG,
    ev_pricing=TEXT,
    facility_type=TEXT,
    intersection_directions=TEXT,
)

# Station fields that the feed still sends but no longer maintains.
STATION_DEPRECATED = struct(
    groups_with_access_code=TEXT,
    groups_with_access_code_fr=TEXT,
    ng_fill_type_code=TEXT,
    ng_psi=TEXT,
    ng_vehicle_class=TEXT,
    cng_vehicle_class=TEXT,
    lng_vehicle_class=TEXT,
)

STATION_CURRENT = struct(STATION_CORE, STATION_EXTRA)
STATION = struct(STATION_CURRENT, STATION_DEPRECATED)

PRODUCT = struct(
    type=TEXT,
    productYear=TEXT,
    productMake=TEXT,
    productModel=TEXT,
    manufacturer=TEXT,
    size=TEXT,
)

COMPLAINT = struct(
    odiNumber=LONG,
    manufacturer=TEXT,
    crash=FLAG,
    fire=FLAG,
    numberOfInjuries=INT,
    numberOfDeaths=INT,
    dateOfIncident=TEXT,
    dateComplaintFiled=TEXT,
    vin=TEXT,
    components=TEXT,
    summary=TEXT,
    products=ArrayType(PRODUCT),
)

# The fuel-economy feed returns all scalar values as strings.
VEHICLE = struct(
    id=TEXT,
    make=TEXT,
    model=TEXT,
    year=TEXT,
    vehicleClass=TEXT,
    fuelType=TEXT,
    engine=struct(cylinders=TEXT, displacement=TEXT),
    cityMpg=TEXT,
    highwayMpg=TEXT,
    combinedMpg=TEXT,
)


# Append this catch-all field to a record schema to capture undeclared keys, with values as strings or JSON.
OTHER_FIELDS = struct(other_fields=MapType(TEXT, TEXT))


def get_element_schema(field: StructField) -> StructType | None:
    """Return the element schema if the field is an array of structs, otherwise None."""
    element_type = (
        field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
    )
    return element_type if isinstance(element_type, StructType) else None


def _append_fields(schema: StructType, extra_fields: StructType) -> StructType:
    field_types = {
        field.name: (
            field.dataType
            if (element := get_element_schema(field)) is None
            else ArrayType(_append_fields(element, extra_fields))
        )
        for field in schema
        if field not in OTHER_FIELDS
    }
    return struct(struct(**field_types), extra_fields)


def with_other_fields(schema: StructType) -> StructType:
    """Add `OTHER_FIELDS` to the schema and, recursively, to its arrays of structs."""
    return _append_fields(schema, OTHER_FIELDS)


def without_other_fields(schema: StructType) -> StructType:
    """Remove `OTHER_FIELDS` from the schema, leaving only the declared feed fields."""
    return _append_fields(schema, struct())


@dataclass(frozen=True)
class Feed:
    """Definition of a web API feed.

    `records_key` is the key of the records array in a response body; if None, the body is a single record.
    `request_fields` are the request parameters. Responses are deduplicated on `answer_key`, keeping the
    latest usable one. `quoted_numbers` lists integer fields that often arrive as JSON strings.
    """

    name: str
    table: str
    record: StructType
    records_key: str | None
    request_fields: StructType
    answer_key: str = "request_id"
    quoted_numbers: tuple[str, ...] = ()

    @property
    def response(self) -> StructType:
        """The schema of the feed's landed response table."""
        metadata = struct(response_id=LONG, request_id=LONG, fetched_at=TIMESTAMP)
        return struct(metadata, self.request_fields, http_status=INT, body=TEXT)

    def fields(self, *names: str) -> StructType:
        """Return the record schema pruned to the given fields, which is faster to parse."""
        return StructType([self.record[name] for name in names])


STATIONS = Feed(
    "stations",
    "station_responses",
    STATION,
    "fuel_stations",
    struct(),
    quoted_numbers=("id",),
)
COMPLAINTS = Feed(
    "complaints",
    "complaint_responses",
    COMPLAINT,
    "results",
    struct(req_make=TEXT, req_model=TEXT, req_year=TEXT),
)
VEHICLES = Feed(
    "vehicles",
    "vehicle_responses",
    VEHICLE,
    None,
    struct(vehicle_id=LONG),
    "vehicle_id",
)
FEEDS = (STATIONS, COMPLAINTS, VEHICLES)

_ARCHIVE_METADATA = struct(record_no=LONG, pulled_on=DATE)

INPUT_TABLES = {
    "station_records": struct(_ARCHIVE_METADATA, STATION),
    "complaint_records": struct(
        _ARCHIVE_METADATA, COMPLAINTS.request_fields, COMPLAINT
    ),
    "planned_requests": struct(
        request_id=LONG, feed=TEXT, url=TEXT, planned_at=TIMESTAMP
    ),
    **{feed.table: feed.response for feed in FEEDS},
}


@dataclass(frozen=True)
class CountTable:
    """A database table of counts by date. All columns except the count form its composite key."""

    name: str
    schema: StructType
    date_column: str
    count_column: str

    @property
    def keys(self) -> list[str]:
        return [name for name in self.schema.names if name != self.count_column]


CONNECTOR_COUNTS = CountTable(
    "alternativeFuel",
    struct(
        monthYearHistory=DATE,
        fuel_type_code=TEXT,
        country=TEXT,
        state=TEXT,
        city=TEXT,
        ev_connector_types=TEXT,
        numDifConnectors=LONG,
    ),
    date_column="monthYearHistory",
    count_column="numDifConnectors",
)

COMPLAINT_COUNTS = CountTable(
    "complaints",
    struct(
        manufacturer=TEXT,
        productMake=TEXT,
        productModel=TEXT,
        productYear=TEXT,
        components=TEXT,
        numComplaints=LONG,
        dateExtraction=DATE,
    ),
    date_column="dateExtraction",
    count_column="numComplaints",
)
