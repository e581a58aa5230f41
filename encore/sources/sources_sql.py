"""Reference SQL for the path and landing queries, in DuckDB's dialect.

Each constant states what one query returns over the notification and
feed tables registered as views under their names.
"""

PATTERN_FILE_SCAN_SQL = r"""
WITH named AS (
    SELECT path,
           CASE WHEN regexp_full_match(path, 'transformed_data/songs_data/song_transformed_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.csv') THEN 'song'
                WHEN regexp_full_match(path, 'transformed_data/album_data/album_transformed_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.csv') THEN 'album'
                WHEN regexp_full_match(path, 'transformed_data/artist_data/artist_transformed_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.csv') THEN 'artist'
           END AS shaped,
           try_strptime(regexp_extract(path, '_transformed_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$', 1),
                        '%Y-%m-%d_%H-%M-%S') AS stamp
    FROM feed_files
)
SELECT path,
       CASE WHEN stamp IS NOT NULL THEN shaped END AS entity,
       CASE WHEN shaped IS NOT NULL THEN stamp END AS stamp,
       shaped IS NOT NULL AND stamp IS NOT NULL AS matches
FROM named
"""

SNAPSHOT_STAMP_FROM_PATH_SQL = r"""
WITH parts AS (
    SELECT DISTINCT path,
           regexp_extract(path, '^raw_data/to_processed/([^/]*)/', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS file_name
    FROM snapshot_files
),
stamped AS (
    SELECT *,
           CASE WHEN regexp_full_match(folder, '[0-9A-Za-z]{22}') THEN folder END AS playlist_id,
           try_strptime(nullif(regexp_extract(file_name, '^snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})', 1), ''),
                        '%Y-%m-%d_%H:%M:%S') AS captured_at
    FROM parts
)
SELECT path, playlist_id, captured_at,
       coalesce(regexp_full_match(file_name, 'snapshot_data_\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}\.json')
                AND playlist_id IS NOT NULL AND captured_at IS NOT NULL, false) AS is_snapshot
FROM stamped
"""

DUPLICATE_NOTIFICATIONS_SQL = """
SELECT path, count(*)::BIGINT AS notifications, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, count(DISTINCT body) = 1 AS same_body
FROM snapshot_files GROUP BY path HAVING count(*) >= 2
"""

SNAPSHOT_LANDING_LAG_SQL = r"""
WITH files AS (
    SELECT path, min(landed_at) AS landed FROM snapshot_files
    WHERE regexp_full_match(path, 'raw_data/to_processed/[0-9A-Za-z]{22}/snapshot_data_\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}\.json')
    GROUP BY path
),
stamped AS (
    SELECT landed,
           try_strptime(regexp_extract(path, 'snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})\.json$', 1),
                        '%Y-%m-%d_%H:%M:%S') AS captured
    FROM files
),
lags AS (
    SELECT CAST(captured AS DATE) AS day, floor(epoch(landed) - epoch(captured))::BIGINT AS lag
    FROM stamped WHERE captured IS NOT NULL
),
ranked AS (
    SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS k, count(*) OVER (PARTITION BY day) AS n
    FROM lags
)
SELECT day, count(*)::BIGINT AS files, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_files,
       max(lag)::BIGINT AS max_lag_seconds,
       max(CASE WHEN k = (n + 1) // 2 THEN lag END)::BIGINT AS median_lag_seconds
FROM ranked GROUP BY day
"""

# Distinct snapshot files with their parsed document (null when the body is
# not valid JSON) and whether it is one JSON object.
SNAPSHOT_DOCS = r"""
WITH files AS (
    SELECT path, any_value(body) AS body FROM snapshot_files
    WHERE regexp_full_match(path, 'raw_data/to_processed/[0-9A-Za-z]{22}/snapshot_data_\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}\.json')
    GROUP BY path
),
docs AS (
    SELECT path,
           regexp_extract(path, '^raw_data/to_processed/([^/]*)/', 1) AS playlist_id,
           try_strptime(regexp_extract(path, 'snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})\.json$', 1),
                        '%Y-%m-%d_%H:%M:%S') AS captured_at,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM files
),
typed AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS parsed FROM docs WHERE captured_at IS NOT NULL
),
scanned AS (
    SELECT path, playlist_id, captured_at, parsed, doc,
           CASE WHEN parsed AND json_type(doc, '$.items') = 'ARRAY'
                THEN json_array_length(doc, '$.items')::INTEGER END AS item_count,
           CASE WHEN parsed AND json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT')
                THEN json_extract(doc, '$.total')::BIGINT END AS total
    FROM typed
)
"""

RAW_JSON_SCAN_SQL = SNAPSHOT_DOCS + """
SELECT path, playlist_id, captured_at, parsed, item_count, total FROM scanned
"""

EXPLODE_ITEMS_SQL = SNAPSHOT_DOCS + r""",
positions AS (
    SELECT path, captured_at, doc, unnest(range(item_count)) AS item_pos
    FROM scanned WHERE item_count > 0
),
items AS (
    SELECT path, captured_at, item_pos, json_extract(doc, '$.items[' || item_pos || ']') AS item
    FROM positions
)
SELECT path, captured_at, item_pos::INTEGER AS item_pos,
       item ->> 'added_at' AS added_at,
       item -> 'track' ->> 'id' AS track_id,
       item -> 'track' ->> 'name' AS track_name,
       (item -> 'track' ->> 'duration_ms')::BIGINT AS duration_ms,
       (item -> 'track' ->> 'popularity')::BIGINT AS popularity,
       item -> 'track' -> 'album' ->> 'id' AS album_id,
       item -> 'track' -> 'album' -> 'artists' -> 0 ->> 'id' AS album_artist_id,
       coalesce(json_array_length(item -> 'track' -> 'artists'), 0)::INTEGER AS n_artists
FROM items
"""
