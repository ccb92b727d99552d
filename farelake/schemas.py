"""Column layouts of the itinerary export, the cleaned table and the trip messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 text columns of the raw itinerary export, in export order.
RAW_ITINERARY_COLUMNS = (
    "id",
    "legId",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "travelDuration",
    "elapsedDays",
    "isNonStop",
    "baseFare",
    "totalFare",
    "seatsRemaining",
    "totalTravelDistance",
    "segmentsDepartureTimeEpochSeconds",
    "segmentsArrivalTimeEpochSeconds",
)

RAW_ITINERARY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_ITINERARY_COLUMNS]
)

# Raw columns that cleaning removes before the completeness check.
DROPPED_RAW_COLUMNS = (
    "searchDate",
    "segmentsDepartureTimeEpochSeconds",
    "segmentsArrivalTimeEpochSeconds",
)

MONEY = T.DecimalType(12, 2)

# The cleaned itinerary table: column name and type, in output order.
CLEAN_ITINERARY_FIELDS = (
    ("id", T.StringType()),
    ("legId", T.StringType()),
    ("flightDate", T.DateType()),
    ("startingAirport", T.StringType()),
    ("destinationAirport", T.StringType()),
    ("travelDuration", T.IntegerType()),
    ("elapsedDays", T.IntegerType()),
    ("isNonStop", T.BooleanType()),
    ("baseFare", MONEY),
    ("totalFare", MONEY),
    ("seatsRemaining", T.IntegerType()),
    ("totalTravelDistance", T.IntegerType()),
)

CLEAN_ITINERARY_COLUMNS = tuple(name for name, _ in CLEAN_ITINERARY_FIELDS)

CLEAN_ITINERARY_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in CLEAN_ITINERARY_FIELDS]
)

ROUTE = ("startingAirport", "destinationAirport")

# The 21 positional fields of one trip message (two segments), in wire order.
TRIP_FIELDS = (
    ("id", T.IntegerType()),
    ("legId", T.StringType()),
    ("firstSegmentDepartureTimeRaw", T.TimestampType()),
    ("secondSegmentDepartureTimeRaw", T.TimestampType()),
    ("firstSegmentArrivalTimeRaw", T.TimestampType()),
    ("secondSegmentArrivalTimeRaw", T.TimestampType()),
    ("firstSegmentArrivalAirportCode", T.StringType()),
    ("secondSegmentArrivalAirportCode", T.StringType()),
    ("firstSegmentDepartureAirportCode", T.StringType()),
    ("secondSegmentDepartureAirportCode", T.StringType()),
    ("firstSegmentAirlineName", T.StringType()),
    ("secondSegmentAirlineName", T.StringType()),
    ("firstSegmentAirlineCode", T.StringType()),
    ("secondSegmentAirlineCode", T.StringType()),
    ("firstSegmentEquipmentDescription", T.StringType()),
    ("secondSegmentEquipmentDescription", T.StringType()),
    ("firstSegmentDurationInSeconds", T.IntegerType()),
    ("secondSegmentDurationInSeconds", T.IntegerType()),
    ("firstSegmentDistance", T.IntegerType()),
    ("secondSegmentDistance", T.IntegerType()),
    ("firstSegmentCabinCode", T.StringType()),
)

TRIP_COLUMNS = tuple(name for name, _ in TRIP_FIELDS)

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# The same layout with every field as text, used to split a line before typing it.
TRIP_TEXT_DDL = ", ".join(f"`{name}` STRING" for name in TRIP_COLUMNS)

# Record layout delivered by a message-topic subscription.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
