"""Column expressions: log parsing, URL decoding and request times."""

from shoplens.functions.logs import (
    COMBINED_FIELDS,
    COMBINED_LOG_PATTERN,
    CATALOG_REQUEST_PATTERN,
    ROUTE_PATTERN,
    catalog_tail,
    event_time,
    form_decode,
    is_decodable,
    line_wall_hour,
    line_wall_hour_text,
    ntz_as_utc,
    catalog_fields,
    catalog_groups,
    combined_fields,
    combined_groups,
    route_fields,
    route_groups,
    parse_combined,
    path_segments,
    percent_decode,
    record_lines,
    regex_groups,
    route_parts,
    utc_date,
    utc_minute,
    wall_date,
    wall_hour,
)
