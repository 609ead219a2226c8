"""Schemas and column groups shared across the library."""

MAX_NAME_LENGTH = 255

ENDPOINTS = ("origin", "destination")
ROUTE_COLUMNS = ("origin_lon", "origin_lat", "destination_lon", "destination_lat")
TRIP_VALUE_COLUMNS = ("region", *ROUTE_COLUMNS, "datetime", "datasource")
MESSAGE_KEYS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")

TRIPS = """
    id bigint,
    region string,
    origin_coord struct<lon: double, lat: double>,
    destination_coord struct<lon: double, lat: double>,
    datetime timestamp_ntz,
    datasource string
"""

ENVELOPES = """
    envelope_id bigint,
    delivered_at timestamp_ntz,
    records array<struct<
        message_id: string,
        receipt_handle: string,
        body: string,
        attributes: struct<
            approximate_receive_count: string,
            sent_timestamp: string,
            sender_id: string,
            approximate_first_receive_timestamp: string>,
        message_attributes: string,
        md5_of_body: string,
        event_source: string,
        event_source_arn: string,
        aws_region: string>>
"""

# The fields that ingest reads from each record in a saved envelope.
SAVED_RECORD = "struct<messageId: string, body: variant>"

MANUAL_TRIPS = TRIPS.replace("id bigint", "entry_id bigint")
ENVELOPE_FILES = "file_name string, file_text string"
CSV_LINES = "file_name string, line_no bigint, line_text string"
QUERY_BOXES = (
    "box_id bigint, min_lon double, min_lat double, max_lon double, max_lat double"
)
REGION_LISTS = "list_id bigint, regions array<string>"

INPUT_TABLES = {
    "trips": TRIPS,
    "manual_trips": MANUAL_TRIPS,
    "envelopes": ENVELOPES,
    "envelope_files": ENVELOPE_FILES,
    "trip_csv_lines": CSV_LINES,
    "query_boxes": QUERY_BOXES,
    "region_lists": REGION_LISTS,
}
