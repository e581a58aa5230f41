"""Reference SQL for the staging jobs, in DuckDB's dialect.

Each constant states what one staging query returns, over the staging
tables registered as views under their names.
"""

DEDUP_ALBUMS_PER_BATCH_SQL = """
SELECT batch_id, album_id, name, release_date, total_tracks, url, file_row FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, album_id ORDER BY file_row) AS rn
    FROM staged_albums) WHERE rn = 1
"""

DEDUP_ARTISTS_PER_BATCH_SQL = """
SELECT batch_id, artist_id, artist_name, external_url, file_row FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, artist_id ORDER BY file_row) AS rn
    FROM staged_artists) WHERE rn = 1
"""

LATEST_STAGED_SONG_SQL = r"""
SELECT song_id, song_name, duration_ms, url, popularity, song_added, album_id, artist_id,
       batch_id, source_file, file_row, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY song_id
        ORDER BY regexp_extract(source_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1) DESC,
                 batch_id DESC, file_row DESC) AS rn
    FROM staged_songs) WHERE rn = 1
"""

FIRST_STAGED_FACT_SQL = """
SELECT song_id, album_id, artist_id, popularity, duration_ms, song_added, batch_id, file_row
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY song_id, album_id, artist_id ORDER BY batch_id, file_row) AS rn
    FROM staged_songs) WHERE rn = 1
"""

CONFORM_STAGED_SONGS_SQL = """
SELECT batch_id, file_row, song_id, len(reasons) = 0 AS valid, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN song_id IS NULL OR album_id IS NULL OR artist_id IS NULL THEN 'null_key' END,
        CASE WHEN length(song_id) > 22 OR length(album_id) > 22 OR length(artist_id) > 22
                  OR length(song_name) > 100 OR length(url) > 100 THEN 'too_long' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM staged_songs)
"""

STAGING_REPLAYED_FILES_SQL = """
SELECT * FROM (
    SELECT 'staged_songs' AS table_name, source_file, count(DISTINCT batch_id)::BIGINT AS loads,
           min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*)::BIGINT AS rows
    FROM staged_songs GROUP BY source_file
    UNION ALL
    SELECT 'staged_albums', source_file, count(DISTINCT batch_id)::BIGINT, min(batch_id),
           max(batch_id), count(*)::BIGINT
    FROM staged_albums GROUP BY source_file
    UNION ALL
    SELECT 'staged_artists', source_file, count(DISTINCT batch_id)::BIGINT, min(batch_id),
           max(batch_id), count(*)::BIGINT
    FROM staged_artists GROUP BY source_file
) WHERE loads >= 2
"""

STAGING_BATCH_AUDIT_SQL = r"""
WITH rows AS (
    SELECT 'song' AS entity, batch_id, source_file, loaded_at FROM staged_songs
    UNION ALL SELECT 'album', batch_id, source_file, loaded_at FROM staged_albums
    UNION ALL SELECT 'artist', batch_id, source_file, loaded_at FROM staged_artists
),
stamped AS (
    SELECT *, nullif(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '') AS stamp
    FROM rows
),
per_batch AS (
    SELECT batch_id,
           count(*) FILTER (WHERE entity = 'song') AS song_rows,
           count(*) FILTER (WHERE entity = 'album') AS album_rows,
           count(*) FILTER (WHERE entity = 'artist') AS artist_rows,
           coalesce(min(stamp) FILTER (WHERE entity = 'song'),
                    min(stamp) FILTER (WHERE entity = 'album'),
                    min(stamp) FILTER (WHERE entity = 'artist')) AS stamp,
           min(loaded_at) AS loaded_at,
           count(DISTINCT stamp) = 1 AND count(*) FILTER (WHERE stamp IS NULL) = 0 AS stamps_agree
    FROM stamped GROUP BY batch_id
)
SELECT batch_id, song_rows::BIGINT AS song_rows, album_rows::BIGINT AS album_rows,
       artist_rows::BIGINT AS artist_rows,
       timezone('UTC', strptime(stamp, '%Y-%m-%d_%H-%M-%S')) AS capture_stamp,
       loaded_at,
       (epoch(loaded_at) - epoch(timezone('UTC', strptime(stamp, '%Y-%m-%d_%H-%M-%S'))))::BIGINT AS lag_seconds,
       stamps_agree
FROM per_batch
"""
