"""Keys and declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RESULT_KEY = ("sked_id", "driver_id")
FALLBACK_KEY = ("sked_id", "driver", "car_number")
RACE_SLOT = ("series_id", "season", "season_race_num")
RACE_KEYS = ("sked_id", *RACE_SLOT)
RACE_CONTEXT = (
    "race_date_text",
    "race_date",
    "track",
    "race_name_raw",
    "race_name",
    "track_type",
)
CAR_COLUMNS = ("driver", "team", "make", "car_number")
MEASURES = ("start_pos", "finish_pos", "pts", "laps", "led")
QUALIFYING_COLUMNS = ("start_pos", "qual_speed", "pole_speed", "qual_round")

# Sort order of stored tables. Models are trained on the first rows in this order.
CANONICAL_ORDER = ("race_date", "season", "season_race_num", "driver_id", "sked_id")

# Series assumed for tables that do not specify one.
DEFAULT_SERIES_ID = 1

# Maps alternative spreadsheet-style headers to the declared column names.
HEADER_ALIASES = {
    "year": "season",
    "Driver": "driver",
    "Team": "team",
    "Make": "make",
    "CarNumber": "car_number",
    "Start": "start_pos",
    "Finish": "finish_pos",
    "Pts": "pts",
    "Laps": "laps",
    "Led": "led",
    "Status": "status",
}


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_RACE_KEY_FIELDS = [
    *_fields(LongType(), "sked_id", "series_id"),
    *_fields(IntegerType(), "season", "season_race_num"),
]

SCHEMAS = {
    "race_results": StructType(
        _fields(LongType(), "row_id")
        + _RACE_KEY_FIELDS
        + _fields(StringType(), *RACE_CONTEXT, *CAR_COLUMNS)
        + _fields(DoubleType(), *MEASURES)
        + _fields(StringType(), "status", "source_name")
        + _fields(IntegerType(), "source_rank")
        + _fields(StringType(), "source_url", "driver_id")
        + _fields(TimestampType(), "loaded_at")
    ),
    "race_entries": StructType(
        _fields(LongType(), "row_id")
        + _RACE_KEY_FIELDS
        + _fields(StringType(), *RACE_CONTEXT, *CAR_COLUMNS)
        + _fields(DoubleType(), "start_pos")
        + _fields(StringType(), "driver_id")
        + _fields(TimestampType(), "loaded_at")
    ),
    "race_qualifying": StructType(
        _fields(LongType(), "row_id", "sked_id")
        + _fields(StringType(), "driver_id")
        + _fields(DoubleType(), "start_pos", "qual_speed", "pole_speed")
        + _fields(StringType(), "qual_round")
    ),
    "speed_runs": StructType(
        _fields(LongType(), "run_id", "sked_id")
        + _fields(StringType(), "driver_id")
        + _fields(DoubleType(), "qual_speed")
        + _fields(TimestampType(), "recorded_at")
    ),
    "race_calendar": StructType(
        _RACE_KEY_FIELDS + _fields(StringType(), *RACE_CONTEXT)
    ),
    "result_pages": StructType(
        _fields(LongType(), "page_id")
        + _RACE_KEY_FIELDS
        + _fields(StringType(), "source_url")
        + _fields(TimestampType(), "fetched_at")
        + _fields(StringType(), "html")
    ),
    "entry_requests": StructType(
        _fields(LongType(), "request_id")
        + _RACE_KEY_FIELDS
        + _fields(StringType(), "roster_csv")
    ),
    "matchup_requests": StructType(
        _fields(LongType(), "request_id", "series_id")
        + _fields(IntegerType(), "season", "season_race_num")
        + _fields(StringType(), "driver_a", "driver_b")
        + _fields(TimestampType(), "asked_at")
    ),
    "race_facts": StructType(
        _fields(LongType(), "row_id", "sked_id")
        + _fields(StringType(), "rr_race_url")
        + _fields(IntegerType(), "laps_scheduled")
        + _fields(DoubleType(), "distance_mi_scheduled")
        + _fields(IntegerType(), "stage1_len", "stage2_len", "stage3_len")
        + _fields(IntegerType(), "cautions", "caution_laps")
        + _fields(StringType(), "scheduled_start_time_local")
    ),
    "weather_reports": StructType(
        _fields(LongType(), "row_id", "sked_id")
        + _fields(
            DoubleType(), "wx_temp_f", "wx_wind_mph", "wx_gust_mph", "wx_precip_in"
        )
        + _fields(IntegerType(), "wx_precip_flag")
        + _fields(StringType(), "wx_time_used", "wx_source")
    ),
    "track_facts": StructType(
        _fields(LongType(), "row_id")
        + _fields(StringType(), "track_canonical", "rr_track_url")
        + _fields(DoubleType(), "track_length_mi")
        + _fields(StringType(), "track_surface")
        + _fields(
            DoubleType(), "banking_turns_deg", "banking_front_deg", "banking_back_deg"
        )
        + _fields(StringType(), "layout_type")
        + _fields(DoubleType(), "track_lat", "track_lon")
        + _fields(StringType(), "track_timezone")
    ),
}
