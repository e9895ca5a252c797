-- Cleaned column names per landed file header and their collisions.
WITH parts AS (
    SELECT file_name, string_split(header_line, ',') AS names FROM landed_files
),
fields AS (
    SELECT file_name,
           unnest(range(1, len(names) + 1)) AS position,
           unnest(names) AS raw_name
    FROM parts
),
cleaned AS (
    SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
           replace(replace(regexp_replace(raw_name, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-', '_'), ' ', '_') AS clean_name
    FROM fields
)
SELECT file_name, position, raw_name, clean_name,
       count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM cleaned
