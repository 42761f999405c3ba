"""Trip record layouts.

A trip record has 20 fields. The raw layout keeps every field as text; the published typed layout
gives each field a type. Field names and types below are the published ones, in file order.
"""

from pyspark.sql import types as T

# The 20 trip fields, in the order the CSV header lists them.
TRIP_FIELDS = [
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]

# Published type of each field: 32-bit integers, 32-bit floats, local timestamps and one text field.
TYPED_FIELD_TYPES = {
    "taxi_id": T.IntegerType(),
    "trip_start_timestamp": T.TimestampNTZType(),
    "trip_end_timestamp": T.TimestampNTZType(),
    "trip_seconds": T.IntegerType(),
    "trip_miles": T.FloatType(),
    "pickup_census_tract": T.IntegerType(),
    "dropoff_census_tract": T.IntegerType(),
    "pickup_community_area": T.IntegerType(),
    "dropoff_community_area": T.IntegerType(),
    "fare": T.FloatType(),
    "tips": T.FloatType(),
    "tolls": T.FloatType(),
    "extras": T.FloatType(),
    "trip_total": T.FloatType(),
    "payment_type": T.StringType(),
    "company": T.IntegerType(),
    "pickup_latitude": T.IntegerType(),
    "pickup_longitude": T.IntegerType(),
    "dropoff_latitude": T.IntegerType(),
    "dropoff_longitude": T.IntegerType(),
}

RAW_TRIP_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TRIP_FIELDS])
TYPED_TRIP_SCHEMA = T.StructType(
    [T.StructField(name, TYPED_FIELD_TYPES[name]) for name in TRIP_FIELDS]
)

# The header line of a trip CSV file.
TRIP_HEADER = ",".join(TRIP_FIELDS)

# Column that names the CSV file a record came from.
SOURCE_FILE = "source_file"
