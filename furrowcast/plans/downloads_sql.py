"""DuckDB reference SQL for the download queries, over views named after the tables."""

from furrowcast.plans.photos_sql import with_format_and_fault_sql
from furrowcast.plans.weather_sql import IS_PERMANENT_FAILURE_SQL

REQUESTED_DOWNLOADS_SQL = r"""
WITH paths AS (
    SELECT *, regexp_replace(regexp_extract(image_url, '^[^?#]*'), '^\w+://[^/]*', '') AS path
    FROM observations WHERE image_url != ''
), names AS (
    SELECT *, string_split(rtrim(regexp_replace(path, ';[^/]*$', ''), '/'), '/')[-1] AS name
    FROM paths
)
SELECT line_no, id, image_url,
    id || coalesce(nullif(regexp_extract(name, '^.+(\.[^.]+)$', 1), ''), '.jpg') AS file_name
FROM names
"""

HOST_LOADS_SQL = f"""
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(DISTINCT url) AS n_requests,
    least(n_requests, 8) AS n_lanes, ceil(n_requests / (8 * 2500))::BIGINT AS min_commits
FROM (SELECT arg_min(image_url, line_no) AS url FROM ({REQUESTED_DOWNLOADS_SQL}) GROUP BY file_name)
GROUP BY host
"""

_LINE_RESPONSES_SQL = f"""
SELECT lines.*, coalesce(content, ''::BLOB) AS content,
    min(line_no) FILTER (http_status < 400) OVER (PARTITION BY file_name) AS saved_by
FROM ({REQUESTED_DOWNLOADS_SQL}) AS lines LEFT JOIN photo_responses ON url = image_url
"""
_STATUS_SQL = (
    "if(line_no = saved_by, 'saved', if(line_no > saved_by, 'skipped', 'failed'))"
)

DOWNLOAD_STATUSES_SQL = f"""
SELECT line_no, id, file_name, {_STATUS_SQL} AS status,
    if(line_no = saved_by, octet_length(content), NULL) AS size_bytes,
    if(line_no = saved_by, sha256(content), NULL) AS sha256
FROM ({_LINE_RESPONSES_SQL})
"""

RESUMED_STATUSES_SQL = f"""
SELECT line_no, file_name, if(line_no <= stop, {_STATUS_SQL}, NULL) AS first_status,
    if(saved_by <= stop, 'skipped', {_STATUS_SQL}) AS second_status
FROM (
    SELECT *, max(line_no) FILTER (share <= 0.5) OVER () AS stop
    FROM (SELECT *, cume_dist() OVER (ORDER BY line_no) AS share FROM ({_LINE_RESPONSES_SQL}))
)
"""

REPAIRED_STATUSES_SQL = f"""
WITH lines AS (
    SELECT line_no, file_name, fault,
        min(line_no) FILTER (http_status < 400) OVER name AS saved_by,
        min(line_no) FILTER (http_status < 400 AND fault IS NULL) OVER name AS whole_from
    FROM ({REQUESTED_DOWNLOADS_SQL})
    LEFT JOIN ({with_format_and_fault_sql("photo_responses")}) ON url = image_url
    WINDOW name AS (PARTITION BY file_name)
)
SELECT line_no, file_name, {_STATUS_SQL} AS first_status, if(line_no = saved_by, fault, NULL) AS fault,
    CASE WHEN whole_from = saved_by OR whole_from < line_no THEN 'skipped'
        WHEN whole_from = line_no THEN 'saved' ELSE 'failed' END AS second_status
FROM lines
"""

FAILING_LINKS_SQL = f"""
WITH lines AS (
    SELECT image_url, {IS_PERMANENT_FAILURE_SQL} AS is_refused, (http_status < 400) IS TRUE AS works,
        first(works) OVER (PARTITION BY file_name ORDER BY line_no) AS first_works,
        bool_or(works) OVER (PARTITION BY file_name) AS is_saved
    FROM ({REQUESTED_DOWNLOADS_SQL}) LEFT JOIN photo_responses ON url = image_url
)
SELECT image_url, lower(regexp_extract(image_url, '://([^/?#]*)', 1)) AS host,
    if(is_refused OR bool_and(is_saved), 1, 2)::BIGINT AS n_failures,
    is_refused::BIGINT AS n_refusals
FROM lines WHERE NOT works AND NOT first_works GROUP BY image_url, is_refused
"""

STORED_FILES_SQL = f"""
SELECT file_name, line_no, image_url, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ({_LINE_RESPONSES_SQL}) WHERE line_no = saved_by
"""

FOLDER_ACTIONS_SQL = f"""
SELECT file_name, size_bytes, sha256, if(first_status = 'saved', 'kept', 'written') AS action
FROM ({STORED_FILES_SQL}) JOIN ({RESUMED_STATUSES_SQL}) USING (line_no, file_name)
"""
