"""DuckDB reference queries for ``tabflow.plans.storage``."""

from tabflow.plans.shared_sql import PASSENGERS_AFTER_CSV_ROUNDTRIP

EXPORTED_PASSENGERS = f"SELECT * FROM {PASSENGERS_AFTER_CSV_ROUNDTRIP}"

BOOKINGS_AS_TEXT = """
SELECT * REPLACE (
    CASE WHEN requests IS NOT NULL THEN concat(
        '[', array_to_string(list_transform(requests, lambda r: coalesce(r, 'null')), ', '), ']'
    ) END AS requests,
    CASE WHEN desk IS NOT NULL THEN concat(
        '{', coalesce(desk.channel, 'null'), ', ', coalesce(desk.office::VARCHAR, 'null'), '}'
    ) END AS desk)
FROM bookings
"""

EXPORTED_NESTED_COLUMNS = f"""
SELECT booking_id, passenger_id, requests, desk FROM ({BOOKINGS_AS_TEXT})
"""

PASSENGERS_PER_FORMAT = """
SELECT unnest(['parquet', 'orc', 'json']) AS file_format, * FROM passengers
"""

COUNTS_AFTER_WRITES = """
WITH listed AS (SELECT count(*) AS row_count, count(DISTINCT passenger_id) AS id_count
                FROM passengers),
     booked AS (SELECT count(*), count(DISTINCT passenger_id) FROM bookings),
     everyone AS (SELECT count(*), count(DISTINCT passenger_id)
                  FROM (SELECT passenger_id FROM passengers
                        UNION ALL SELECT passenger_id FROM bookings))
SELECT 1 AS step_no, 'error' AS save_mode, false AS refused, * FROM listed
UNION ALL SELECT 2, 'append', false, * FROM everyone
UNION ALL SELECT 3, 'ignore', false, * FROM everyone
UNION ALL SELECT 4, 'error', true, * FROM everyone
UNION ALL SELECT 5, 'overwrite', false, * FROM booked
"""
