"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The curated flight table, in stored order: (name, type).
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("fl_date", T.DateType()),
    ("op_carrier", T.StringType()),
    ("op_carrier_fl_num", T.StringType()),
    ("origin", T.StringType()),
    ("origin_city_name", T.StringType()),
    ("origin_state_name", T.StringType()),
    ("dest", T.StringType()),
    ("dest_city_name", T.StringType()),
    ("dest_state_name", T.StringType()),
    ("crs_dep_time", T.StringType()),
    ("dep_time", T.StringType()),
    ("dep_delay", T.FloatType()),
    ("dep_delay_minutes", T.FloatType()),
    ("dep_del15", T.FloatType()),
    ("taxi_out", T.FloatType()),
    ("wheels_off", T.StringType()),
    ("wheels_on", T.StringType()),
    ("taxi_in", T.FloatType()),
    ("crs_arr_time", T.StringType()),
    ("arr_time", T.StringType()),
    ("arr_delay", T.FloatType()),
    ("arr_delay_minutes", T.FloatType()),
    ("arr_del15", T.FloatType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.IntegerType()),
    ("crs_elapsed_time", T.FloatType()),
    ("actual_elapsed_time", T.FloatType()),
    ("air_time", T.FloatType()),
    ("distance", T.FloatType()),
    ("carrier_delay", T.FloatType()),
    ("weather_delay", T.FloatType()),
    ("nas_delay", T.FloatType()),
    ("security_delay", T.FloatType()),
    ("late_aircraft_delay", T.FloatType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("dayofmonth", T.IntegerType()),
    ("dayofweek", T.IntegerType()),
    ("is_delay", T.IntegerType()),
]
FLIGHT_NAMES = [name for name, _ in FLIGHT_COLUMNS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

# The 35 used fields of the delivered files and the stored column each feeds,
# in stored order.  Apart from the first three, a stored name is the raw name
# lower-cased with underscores removed.
RAW_TO_FLIGHT: list[tuple[str, str]] = [
    ("FlightDate", "fl_date"),
    ("IATA_CODE_Reporting_Airline", "op_carrier"),
    ("Flight_Number_Reporting_Airline", "op_carrier_fl_num"),
    ("Origin", "origin"),
    ("OriginCityName", "origin_city_name"),
    ("OriginStateName", "origin_state_name"),
    ("Dest", "dest"),
    ("DestCityName", "dest_city_name"),
    ("DestStateName", "dest_state_name"),
    ("CRSDepTime", "crs_dep_time"),
    ("DepTime", "dep_time"),
    ("DepDelay", "dep_delay"),
    ("DepDelayMinutes", "dep_delay_minutes"),
    ("DepDel15", "dep_del15"),
    ("TaxiOut", "taxi_out"),
    ("WheelsOff", "wheels_off"),
    ("WheelsOn", "wheels_on"),
    ("TaxiIn", "taxi_in"),
    ("CRSArrTime", "crs_arr_time"),
    ("ArrTime", "arr_time"),
    ("ArrDelay", "arr_delay"),
    ("ArrDelayMinutes", "arr_delay_minutes"),
    ("ArrDel15", "arr_del15"),
    ("Cancelled", "cancelled"),
    ("CancellationCode", "cancellation_code"),
    ("Diverted", "diverted"),
    ("CRSElapsedTime", "crs_elapsed_time"),
    ("ActualElapsedTime", "actual_elapsed_time"),
    ("AirTime", "air_time"),
    ("Distance", "distance"),
    ("CarrierDelay", "carrier_delay"),
    ("WeatherDelay", "weather_delay"),
    ("NASDelay", "nas_delay"),
    ("SecurityDelay", "security_delay"),
    ("LateAircraftDelay", "late_aircraft_delay"),
]
USED_RAW_FIELDS = [raw for raw, _ in RAW_TO_FLIGHT]
_TYPES = dict(FLIGHT_COLUMNS)
FLOAT_FIELDS = [raw for raw, col in RAW_TO_FLIGHT if isinstance(_TYPES[col], T.FloatType)]
FLAG_FIELDS = [raw for raw, col in RAW_TO_FLIGHT if isinstance(_TYPES[col], T.IntegerType)]
TEXT_FIELDS = [raw for raw, col in RAW_TO_FLIGHT
               if isinstance(_TYPES[col], T.StringType)]

# The live flight event: JSON field, stored column, type, and the raw file field it
# is encoded from.  The message key is the flight date text.
EVENT_FIELDS: list[tuple[str, str, T.DataType, str]] = [
    ("FL_DATE", "fl_date", T.StringType(), "FlightDate"),
    ("OP_CARRIER", "op_carrier", T.StringType(), "IATA_CODE_Reporting_Airline"),
    ("OP_CARRIER_FL_NUM", "op_carrier_fl_num", T.StringType(), "Flight_Number_Reporting_Airline"),
    ("ORIGIN", "origin", T.StringType(), "Origin"),
    ("DEST", "dest", T.StringType(), "Dest"),
    ("DEP_DELAY", "dep_delay", T.FloatType(), "DepDelay"),
    ("ARR_DELAY", "arr_delay", T.FloatType(), "ArrDelay"),
    ("CANCELLED", "cancelled", T.IntegerType(), "Cancelled"),
    ("DIVERTED", "diverted", T.IntegerType(), "Diverted"),
    ("DISTANCE", "distance", T.FloatType(), "Distance"),
    ("TAXI_OUT", "taxi_out", T.FloatType(), "TaxiOut"),
    ("TAXI_IN", "taxi_in", T.FloatType(), "TaxiIn"),
    ("AIR_TIME", "air_time", T.FloatType(), "AirTime"),
]
EVENT_NAMES = [c for _, c, _, _ in EVENT_FIELDS]

# Message log columns, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Model inputs.
DELAY_TRAINING_COLUMNS = ["month", "dayofmonth", "dayofweek", "op_carrier", "origin", "dest",
                          "arr_delay", "distance", "is_delay"]
CANCEL_TRAINING_COLUMNS = ["month", "dayofmonth", "dayofweek", "op_carrier", "origin", "dest",
                           "distance", "cancelled"]
