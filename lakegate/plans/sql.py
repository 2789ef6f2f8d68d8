"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the tables registered as views under their own names
and must return the same rows as the Spark job of the same purpose; the
tests compare the two. The Spark jobs do not use these statements.
"""

# Arrival rule: lake.storage, Object Created, bucket geo-lake-raw, key prefix
# 'city-data/' and/or suffix 'CityData.csv', upload reasons.
_ARRIVAL_BASE = """
SELECT event_id, event_time, received_at,
       detail['bucket']['name'] AS bucket,
       detail['object']['key'] AS object_key,
       detail['reason'] AS reason
FROM object_events
WHERE source = 'lake.storage' AND detail_type = 'Object Created'
  AND detail['bucket']['name'] = 'geo-lake-raw'
  AND detail['reason'] IN ('PutObject', 'CompleteMultipartUpload', 'CopyObject')
"""

ARRIVALS_PREFIX_OR_SUFFIX = _ARRIVAL_BASE + """
  AND (starts_with(detail['object']['key'], 'city-data/') OR ends_with(detail['object']['key'], 'CityData.csv'))
"""

ARRIVALS_PREFIX_AND_SUFFIX = _ARRIVAL_BASE + """
  AND starts_with(detail['object']['key'], 'city-data/') AND ends_with(detail['object']['key'], 'CityData.csv')
"""

FIRST_RECEIPT_PER_EVENT = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS n
  FROM object_events)
SELECT event_id, event_time, received_at AS first_received_at, n AS deliveries,
       source, detail_type,
       detail['bucket']['name'] AS bucket, detail['object']['key'] AS object_key, detail['reason'] AS reason
FROM r WHERE rn = 1
"""

LATE_FIRST_RECEIPTS = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM object_events)
SELECT event_id, event_time, received_at AS first_received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM r WHERE rn = 1 AND (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 > 3600
"""

_INVENTORY = """
WITH e AS (
  SELECT detail['bucket']['name'] AS bucket,
         url_decode(replace(detail['object']['key'], '+', ' ')) AS object_key,
         event_id, event_time, detail_type = 'Object Deleted' AS deleted,
         detail['object']['size'] AS size, detail['object']['etag'] AS etag
  FROM object_events
  WHERE source = 'lake.storage' AND detail_type IN ('Object Created', 'Object Deleted')
    AND detail['bucket']['name'] IS NOT NULL AND detail['object']['key'] IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key
                               ORDER BY event_time DESC, deleted DESC, event_id DESC) AS rn
  FROM e)
SELECT bucket, object_key, size, etag, event_time AS created_at FROM r WHERE rn = 1 AND NOT deleted
"""

CURRENT_OBJECTS = _INVENTORY

OBJECT_EVENTS_IN_ORDER = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy
  FROM object_events
  WHERE source = 'lake.storage' AND detail_type IN ('Object Created', 'Object Deleted')
    AND detail['bucket']['name'] IS NOT NULL AND detail['object']['key'] IS NOT NULL),
o AS (
  SELECT detail['bucket']['name'] AS bucket, url_decode(replace(detail['object']['key'], '+', ' ')) AS object_key,
         event_id, detail_type, event_time, received_at,
         detail['object']['size'] AS size, detail['object']['etag'] AS etag
  FROM e WHERE copy = 1)
SELECT bucket, object_key, row_number() OVER w AS seq, event_id, detail_type, event_time, received_at, size, etag,
       coalesce(min(received_at) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) >= received_at, true) AS applied
FROM o
WINDOW w AS (PARTITION BY bucket, object_key ORDER BY event_time, detail_type = 'Object Deleted', event_id)
"""

UNMATCHED_UPLOADS_AND_EVENTS = """
WITH c AS (
  SELECT event_id, detail['bucket']['name'] AS bucket,
         url_decode(replace(detail['object']['key'], '+', ' ')) AS object_key,
         detail['object']['etag'] AS etag,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
  FROM object_events WHERE source = 'lake.storage' AND detail_type = 'Object Created'),
ce AS (SELECT * FROM c WHERE rn = 1)
SELECT 'upload_without_event' AS side, f.file_id, CAST(NULL AS VARCHAR) AS event_id, f.bucket, f.object_key, f.etag
FROM landed_files f
WHERE NOT EXISTS (SELECT 1 FROM ce WHERE ce.bucket = f.bucket AND ce.object_key = f.object_key AND ce.etag = f.etag)
UNION ALL
SELECT 'event_without_upload', CAST(NULL AS BIGINT), ce.event_id, ce.bucket, ce.object_key, ce.etag
FROM ce
WHERE NOT EXISTS (SELECT 1 FROM landed_files f WHERE ce.bucket = f.bucket AND ce.object_key = f.object_key AND ce.etag = f.etag)
"""

NEWEST_VERSION_PER_OBJECT = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY bucket, object_key) AS versions,
         min(uploaded_at) OVER (PARTITION BY bucket, object_key) AS first_uploaded_at
  FROM landed_files)
SELECT bucket, object_key, file_id, uploaded_at, etag, versions, first_uploaded_at FROM r WHERE rn = 1
"""

SPARK_SAFE_CATALOG_NAMES = """
WITH n AS (
  SELECT database_name, table_name,
         regexp_replace(lower(database_name), '[^a-z0-9_]', '_', 'g') AS nd,
         regexp_replace(lower(table_name), '[^a-z0-9_]', '_', 'g') AS nt
  FROM catalog_tables),
g AS (SELECT nd, nt, count(DISTINCT (database_name, table_name)) AS k FROM n GROUP BY nd, nt)
SELECT database_name, table_name, n.nd AS normalized_database, n.nt AS normalized_table, g.k > 1 AS collides
FROM n JOIN g ON n.nd = g.nd AND n.nt = g.nt
"""

TABLES_WITHOUT_OBJECTS = """
WITH inv AS (""" + _INVENTORY + """),
t AS (
  SELECT database_name, table_name, location,
         regexp_extract(location, '^s3://([^/]*)/?(.*)$', 1) AS b,
         regexp_extract(location, '^s3://([^/]*)/?(.*)$', 2) AS p
  FROM catalog_tables
  WHERE location IS NOT NULL AND starts_with(location, 's3://') AND coalesce(table_type, '') <> 'VIRTUAL_VIEW')
SELECT database_name, table_name, location FROM t
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.bucket = t.b AND starts_with(inv.object_key, t.p))
"""

PROCESSED_ROW_COUNT = "SELECT count(*) AS row_count FROM processed_cities"

PROCESSED_NULL_COUNTS = """
SELECT count(*) - count(id) AS id, count(*) - count(country) AS country, count(*) - count(state) AS state,
       count(*) - count(city) AS city, count(*) - count(population) AS population
FROM processed_cities
"""

_NULL_BY_COLUMN = """
SELECT 'id' AS column_name, CAST(1 AS INTEGER) AS position, count(*) - count(id) AS null_count FROM processed_cities
UNION ALL SELECT 'country', 2, count(*) - count(country) FROM processed_cities
UNION ALL SELECT 'state', 3, count(*) - count(state) FROM processed_cities
UNION ALL SELECT 'city', 4, count(*) - count(city) FROM processed_cities
UNION ALL SELECT 'population', 5, count(*) - count(population) FROM processed_cities
"""

PROCESSED_NULL_VIOLATIONS = "SELECT * FROM (" + _NULL_BY_COLUMN + ") WHERE null_count > 0"

PROCESSED_NULL_COLUMNS = "SELECT column_name, null_count FROM (" + _NULL_BY_COLUMN + ") WHERE null_count > 0"

PROCESSED_GATE_VERDICT = """
WITH c AS (
  SELECT count(*) AS n, count(*) - count(id) AS a, count(*) - count(country) AS b, count(*) - count(state) AS s,
         count(*) - count(city) AS d, count(*) - count(population) AS p
  FROM processed_cities),
f AS (
  SELECT n, list_filter([CASE WHEN a > 0 THEN 'id' END, CASE WHEN b > 0 THEN 'country' END,
                         CASE WHEN s > 0 THEN 'state' END, CASE WHEN d > 0 THEN 'city' END,
                         CASE WHEN p > 0 THEN 'population' END], lambda x: x IS NOT NULL) AS failed
  FROM c)
SELECT 'processed_cities' AS dataset, n AS row_count, failed AS failed_columns, len(failed) = 0 AS passed FROM f
"""

PROCESSED_FIRST_FIVE = """
SELECT * FROM processed_cities
ORDER BY id NULLS LAST, country NULLS LAST, state NULLS LAST, city NULLS LAST, population NULLS LAST
LIMIT 5
"""

PROCESSED_STATE_FILLED = """
SELECT id, country, CASE WHEN state IS NULL OR state = '' THEN 'n/a' ELSE state END AS state, city, population
FROM processed_cities
"""

PROCESSED_STATE_MISSING = """
SELECT id, state, (state IS NULL OR state = '') AS state_missing FROM processed_cities
"""

# White space as Unicode defines it: TAB..CR, NEL and the separators (category Z).
_BLANK = r"'[\t\n\x{0B}\f\r\x{85}\p{Z}]+'"

PROCESSED_MISSING_FORMS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position,
       count(*) - count({c}) AS null_count,
       count(*) FILTER (WHERE {c} = '') AS empty_count,
       count(*) FILTER (WHERE regexp_full_match({c}, {_BLANK})) AS blank_count
FROM processed_cities"""
    for i, c in enumerate(["id", "country", "state", "city", "population"], start=1)
)

PROCESSED_DISTINCT_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS DOUBLE) AS estimated_distinct FROM processed_cities"
    for c in ["id", "country", "state", "city", "population"]
)

HEADER_LINE_VARIANTS = r"""
SELECT regexp_replace(regexp_replace(l.text, '^\x{FEFF}', ''), '\r$', '') AS header,
       count(*) AS uploads, min(f.uploaded_at) AS first_uploaded_at, max(f.uploaded_at) AS last_uploaded_at
FROM landed_lines l JOIN landed_files f ON l.file_id = f.file_id
WHERE l.line_no = 1
GROUP BY 1
"""

# The event stream's final outputs equal these batch statements.
FIRST_RECEIPTS_ONCE = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM object_events)
SELECT event_id, event_time, received_at, source, detail_type,
       detail['bucket']['name'] AS bucket, detail['object']['key'] AS object_key, detail['reason'] AS reason
FROM r WHERE rn = 1
"""

HOURLY_DISTINCT_ARRIVALS = """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       count(DISTINCT event_id) AS arrivals
FROM (""" + ARRIVALS_PREFIX_OR_SUFFIX + """)
GROUP BY 1, 2
"""
