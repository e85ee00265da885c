"""Explicit schemas for the tables that jobs append to or read as streams."""

from furrowcast.columns import MEASURES

MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)

DAILY_WEATHER_SCHEMA = f"site_id long, date date, {MEASURE_FIELDS}"
RESPONSE_SCHEMA = """
    response_id long, site_id long, start_date date, end_date date,
    fetched_at timestamp_ntz, http_status int, body string
"""
READING_SCHEMA = """
    reading_id long, site_id long, local_time timestamp_ntz,
    relative_humidity_2m double, wind_speed_10m double, received_at timestamp_ntz
"""
LOG_ENTRY_SCHEMA = """
    log_id long, site_id long, date date, field_name string, irrigation_amount double
"""
OBSERVATION_SCHEMA = "line_no long, id long, image_url string"
UPLOAD_SCHEMA = """
    upload_id long, site_id long, uploaded_at timestamp_ntz, file_name string, content binary
"""
