"""DuckDB SQL equivalents of the photo file queries, run on views named after the tables."""

from furrowcast.functions.photo_files import SIGNATURES


def with_format_and_fault_sql(table: str) -> str:
    """Build SQL that adds `format` and `fault` columns derived from each file's content."""

    def read_uint32_le_sql(offset: int) -> str:
        big_endian_hex = " || ".join(
            f"substr(h, {2 * (offset + i) + 1}, 2)" for i in (3, 2, 1, 0)
        )
        return f"('0x' || {big_endian_hex})::BIGINT"

    format_cases = [
        f"WHEN regexp_matches(h, '^{s}') THEN '{name}'"
        for name, s in SIGNATURES.items()
    ]
    return f"""
    SELECT * EXCLUDE (h, n), CASE {" ".join(format_cases)} END AS format, CASE
        WHEN coalesce(n, 0) = 0 THEN 'empty' WHEN format IS NULL THEN 'not_an_image'
        WHEN CASE format
            WHEN 'jpeg' THEN NOT regexp_matches(h, '^(..)*FFD9')
            WHEN 'png' THEN NOT regexp_matches(h, '^(..)*49454E44')
            WHEN 'bmp' THEN n < {read_uint32_le_sql(2)} WHEN 'webp' THEN n < 8 + {read_uint32_le_sql(4)}
        END THEN 'cut_short' END AS fault
    FROM (SELECT *, hex(content) AS h, octet_length(content) AS n FROM {table})
    """


CLASS_FOLDERS_SQL = r"""
WITH folders AS (
    SELECT split_part(path, '/', 1) AS folder, count(*) AS n_files,
        translate(regexp_replace(lower(folder), '^\s+|\s+$', '', 'g'), '_-', '  ') AS normalized
    FROM raw_photos WHERE contains(path, '/') GROUP BY folder
), aliases(class_name, normalized, preference) AS (VALUES
    ('alfalfa', 'alfalfa', 1), ('alfalfa', 'alfafa', 2), ('alfalfa', 'lucerne', 3),
    ('garbanzo', 'garbanzo', 1), ('garbanzo', 'garbanzo beans', 2),
    ('garbanzo', 'chickpea', 3), ('garbanzo', 'chickpeas', 4)
)
SELECT folder, normalized, class_name,
    class_name IS NOT NULL
        AND row_number() OVER (PARTITION BY class_name ORDER BY preference, folder) = 1 AS chosen,
    n_files
FROM folders LEFT JOIN aliases USING (normalized)
"""

CLASS_IMAGES_SQL = rf"""
SELECT path, class_name,
    regexp_extract(lower(string_split(path, '/')[-1]), '.(\.[^.]*)$', 1) AS suffix,
    octet_length(content) AS size_bytes
FROM raw_photos JOIN ({CLASS_FOLDERS_SQL}) ON folder = split_part(path, '/', 1)
WHERE chosen AND suffix IN ('.jpg', '.jpeg', '.png', '.bmp', '.webp', '.tif', '.tiff')
"""

IMAGE_FILE_AUDIT_SQL = f"""
SELECT path, class_name, suffix, size_bytes, format, fault,
    suffix != '.' || format AND (suffix, format) NOT IN (('.jpg', 'jpeg'), ('.tif', 'tiff'))
        AS is_misnamed
FROM ({CLASS_IMAGES_SQL}) JOIN ({with_format_and_fault_sql("raw_photos")}) USING (path)
"""

_SHUFFLED_IMAGES_SQL = f"""
SELECT path, class_name, count(*) OVER (PARTITION BY class_name) AS n,
    row_number() OVER (PARTITION BY class_name ORDER BY md5('42:' || path)) - 1 AS place
FROM ({CLASS_IMAGES_SQL})
"""

CAPPED_IMAGES_SQL = (
    f"SELECT path, class_name, place < 50 AS kept FROM ({_SHUFFLED_IMAGES_SQL})"
)

STRATIFIED_SPLIT_SQL = f"""
SELECT path, class_name,
    if(place < val_from, 'train', if(place < test_from, 'val', 'test')) AS split,
    place - if(place < val_from, 0, if(place < test_from, val_from, test_from)) AS number,
    printf('%s/%s/%s_%04d.jpg', split, class_name, class_name, number) AS output_path
FROM (
    SELECT *, floor(n * 0.7e0)::BIGINT AS val_from,
        val_from + floor(n * 0.15e0)::BIGINT AS test_from
    FROM ({_SHUFFLED_IMAGES_SQL})
)
"""

VERSION_SPLITS_SQL = f"""
SELECT number, number = 2 AS is_current, class_name, CASE
    WHEN place < floor(n * train) THEN 'train'
    WHEN place < floor(n * train) + floor(n * val) THEN 'val' ELSE 'test' END AS split,
    count(*) AS n_files
FROM ({_SHUFFLED_IMAGES_SQL}), (VALUES (1, 0.7e0, 0.15e0), (2, 0.8e0, 0.1e0)) v(number, train, val)
GROUP BY ALL
"""

TRAIN_CLASSES_SQL = r"""
SELECT split_part(path, '/', 2) AS class_name,
    (row_number() OVER (ORDER BY class_name) - 1)::INT AS label,
    count(*) FILTER (regexp_matches(lower(path), '\.(bmp|gif|jpeg|jpg|png)$')) AS n_files
FROM sorted_photos WHERE path LIKE 'train/%/%' GROUP BY class_name
"""
