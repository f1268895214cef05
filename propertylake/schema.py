"""Column names and schemas shared by every stage.

Inside the engine columns use snake_case names. Files, messages and search
documents use the feed's external names, some of which hold ``/`` or spaces,
so every boundary maps between the two with the tables below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of one sale in feed order: (engine name, external name).
RAW_FIELDS = [
    ("transaction_id", "Transaction_unique_identifier"),
    ("price", "price"),
    ("transfer_date", "Date_of_Transfer"),
    ("postcode", "postcode"),
    ("property_type", "Property_Type"),
    ("new_build", "Old/New"),
    ("tenure", "Duration"),
    ("paon", "PAON"),
    ("saon", "SAON"),
    ("street", "Street"),
    ("locality", "Locality"),
    ("town", "Town/City"),
    ("district", "District"),
    ("county", "County"),
    ("sale_category", "PPDCategory_Type"),
    ("record_status", "Record_Status - monthly_file_only"),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
EXTERNAL_NAMES = dict(RAW_FIELDS)
ENGINE_NAMES = {external: name for name, external in RAW_FIELDS}

# Raw sale records: every field a nullable string, named by position.
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

# The same record under the external names, as it appears in JSON messages
# and in landed CSV headers.
EXTERNAL_SCHEMA = T.StructType(
    [T.StructField(external, T.StringType(), True) for _, external in RAW_FIELDS]
)

# Columns removed by cleaning: the id (unless kept), street, town and status.
DROPPED_COLUMNS = ["transaction_id", "street", "town", "record_status"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("price", T.LongType(), True),
        T.StructField("transfer_date", T.DateType(), True),
        T.StructField("postcode", T.StringType(), True),
        T.StructField("property_type", T.IntegerType(), True),
        T.StructField("new_build", T.IntegerType(), True),
        T.StructField("tenure", T.IntegerType(), True),
        T.StructField("paon", T.StringType(), True),
        T.StructField("saon", T.StringType(), True),
        T.StructField("locality", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("sale_category", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Search documents: the twelve index fields under their external names and
# the field types declared in the index mapping.
SEARCH_FIELDS = [
    ("price", "price", "integer"),
    ("transfer_date", "Date_of_Transfer", "date"),
    ("postcode", "postcode", "keyword"),
    ("property_type", "Property_Type", "integer"),
    ("new_build", "Old/New", "integer"),
    ("tenure", "Duration", "integer"),
    ("paon", "PAON", "integer"),
    ("saon", "SAON", "integer"),
    ("locality", "Locality", "text"),
    ("district", "District", "text"),
    ("county", "County", "text"),
    ("sale_category", "PPDCategory_Type", "integer"),
]
SEARCH_INDEX = "real_estate_data"
SEARCH_DATE_FORMAT = "MM/dd/yyyy"

# Message envelope as a topic source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Flight records in file order; all INT except the five text columns, then
# the caller-supplied Label.
FLIGHT_COLUMNS = [
    "ActualElapsedTime", "AirTime", "ArrDelay", "ArrTime", "CRSArrTime", "CRSDepTime",
    "CRSElapsedTime", "CancellationCode", "Cancelled", "CarrierDelay", "DayOfWeek",
    "DayofMonth", "DepDelay", "DepTime", "Dest", "Distance", "Diverted", "FlightNum",
    "LateAircraftDelay", "Month", "NASDelay", "Origin", "SecurityDelay", "TailNum",
    "TaxiIn", "TaxiOut", "UniqueCarrier", "WeatherDelay", "Year",
]
FLIGHT_TEXT_COLUMNS = {"CancellationCode", "Dest", "Origin", "TailNum", "UniqueCarrier"}
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in FLIGHT_TEXT_COLUMNS else T.IntegerType(), True)
        for c in FLIGHT_COLUMNS
    ]
    + [T.StructField("Label", T.DoubleType(), True)]
)

# Classifier inputs: nine numeric features in order, then three codes.
FLIGHT_NUMERIC_FEATURES = [
    "Month", "DayofMonth", "FlightNum", "CRSDepTime", "DepDelay", "Distance",
    "CRSArrTime", "Diverted", "Cancelled",
]
FLIGHT_CATEGORICAL_FEATURES = ["UniqueCarrier", "Origin", "Dest"]

# Price model inputs, in feature order.
PRICE_MODEL_CATEGORIES = ["postcode", "property_type", "new_build", "tenure", "sale_category"]
