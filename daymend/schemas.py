"""Column names and schemas of the tables used by the jobs.

Operators take column names as arguments; the names here are only their defaults.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY = "partition_day"
COUNTERS = ("input_counter", "output_counter")
READING_KEY = ("device_id", "session_key", "timestamp_s")
SESSION_KEY = ("device_id", "acct_session_id")

# Column listing the fields that each row supplies in a batch of sparse documents.
SUPPLIED = "_supplied"


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


READINGS_SCHEMA = _build_schema(
    acct_session_id=StringType(),
    device_id=LongType(),
    session_key=StringType(),
    timestamp_s=LongType(),
    status_type=StringType(),
    subscriber_id=LongType(),
    session_time_s=LongType(),
    input_counter=LongType(),
    output_counter=LongType(),
    input_octets=LongType(),
    output_octets=LongType(),
    vendor_attrs=StringType(),
    received_at=TimestampNTZType(),
    partition_day=StringType(),
)

REVIEWED_READINGS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        *(
            field
            for field in READINGS_SCHEMA
            if field.name not in ("subscriber_id", "received_at", DAY)
        ),
        StructField("is_corrupt", BooleanType()),
    ]
)

REPAIR_REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(), day_arg=StringType(), limit_arg=StringType()
)

BILLING_SCHEMA = _build_schema(
    city=StringType(), postcode=StringType(), tariff=StringType()
)

_INVOICE_FIELDS = dict(
    id=StringType(),
    subscriber_id=LongType(),
    status=StringType(),
    total_cents=LongType(),
    issued_at=TimestampNTZType(),
    billing=BILLING_SCHEMA,
    tags=ArrayType(StringType()),
    note=StringType(),
)

INVOICE_INDEX_SCHEMA = _build_schema(**_INVOICE_FIELDS, priority=StringType())

INVOICE_BATCH_SCHEMA = _build_schema(
    seq=LongType(), batch_no=IntegerType(), **_INVOICE_FIELDS, channel=StringType()
)

INVOICE_PATCHES_SCHEMA = _build_schema(seq=LongType(), doc=StringType())

# The invoice fields that a JSON patch may set.
PATCH_FIELDS_SCHEMA = _build_schema(
    status=StringType(),
    total_cents=LongType(),
    billing=BILLING_SCHEMA,
    tags=ArrayType(StringType()),
    note=StringType(),
    priority=StringType(),
)

BULK_RESULTS_SCHEMA = _build_schema(
    result_id=LongType(),
    seq=LongType(),
    op=StringType(),
    attempt=IntegerType(),
    id=StringType(),
    ok=BooleanType(),
    http_status=IntegerType(),
    error_type=StringType(),
    error_reason=StringType(),
    logged_at=TimestampNTZType(),
)

BULK_RESPONSES_SCHEMA = _build_schema(
    response_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
)
