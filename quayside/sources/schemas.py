"""Declared schemas of the landed source tables.

Sources are read with these schemas and never inferred, so an all-null column
keeps its type and a renamed upstream column fails loudly.
"""

from __future__ import annotations

SOURCE_SCHEMAS: dict[str, str] = {
    "ais_positions": (
        "mmsi bigint, base_date_time timestamp_ntz, imo string, vessel_type int, "
        "cargo int, sog double, geometry binary, msg_id bigint"
    ),
    "vessel_snapshots": (
        "imo string, vessel_name string, mmsi bigint, flag_iso2 string, vessel_type int, "
        "gross_tonnage int, snapshot_date date"
    ),
    "vessel_operators": "notice_no bigint, imo string, carrier_scac string, reported_on date",
    "port_index": (
        "unlocode string, port_name string, country_iso2 string, latitude string, "
        "longitude string, lon_min double, lon_max double, lat_min double, lat_max double, "
        "fence_priority int, record_no bigint"
    ),
    "countries": "iso3 string, iso2 string, m49 int, country_name string, region string",
    "chokepoints": "chokepoint_key string, chokepoint_name string, lat double, lon double",
    "chokepoint_rules": "region_a string, region_b string, chokepoint_key string",
    "carriers": "scac string, carrier_name string, snapshot_date date, provenance string",
    "schedules": (
        "service_id string, service_name string, origin_unlocode string, dest_unlocode string, "
        "carrier_scac string, service_frequency int, transit_days int, provenance string, "
        "record_no bigint"
    ),
    "bookings": (
        "booking_id string, shipper string, consignee string, origin_unlocode string, "
        "dest_unlocode string, carrier_scac string, teu int, commodity_hs2 string, "
        "booking_date string, provenance string"
    ),
    "container_events": (
        "_key string, event_id string, booking_id string, container_id string, "
        "origin_unlocode string, dest_unlocode string, vessel_imo string, vessel_mmsi string, "
        "event_stage string, event_ts string, delay_hours double, provenance string"
    ),
    "prior_payloads": "source string, page int, pulled_at timestamp_ntz, payload string",
}

# Columns a position scan must find before any work starts.
REQUIRED_POSITION_COLUMNS = ("mmsi", "vessel_type", "geometry")
