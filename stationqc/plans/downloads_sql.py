"""DuckDB SQL equivalents of the `downloads` plans."""

from stationqc.plans import shared_sql as sql
from stationqc.schemas import MEASURES


def _name_if_differing(name: str) -> str:
    return f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"


_FIRST_FIELD = sql.cast_if_integer(sql.number("split_part(line, ',', 1)"), "BIGINT")

LINE_QUARANTINE = f"""
FROM (
    SELECT file_name, downloaded_at, line_no, line,
        len(string_split(line, ','))::INTEGER AS field_count,
        CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN field_count NOT IN (5, 27, 28) THEN 'bad_width'
            WHEN ({sql.VALID_KEY}) IS NOT TRUE THEN 'bad_key'
            WHEN {sql.date_from_day_of_year()} IS NULL OR time < 0 OR time > 2400 OR time % 100 > 59
                THEN 'bad_clock'
            WHEN field_count > 5 AND NOT ({sql.ON_THE_HOUR}) THEN 'off_hour'
            WHEN list_count([{sql.join_terms(MEASURES)}]) < field_count - 4 THEN 'bad_value'
        END AS reason
    FROM logger_lines LEFT JOIN {sql.records()} USING (file_name, downloaded_at, line_no, line)
) WHERE reason IS NOT NULL
"""

STATION_FILE_CHECK = f"""
WITH files AS (
    SELECT file_name, count(DISTINCT downloaded_at) AS downloads, max(downloaded_at) last_download
    FROM logger_lines GROUP BY file_name),
newest AS (SELECT file_name, {_FIRST_FIELD} AS named FROM {sql.LATEST_LINES}),
expected AS (FROM stations FULL JOIN files USING (file_name))
SELECT file_name, sta, coalesce(downloads, 0) AS downloads, last_download,
    (SELECT count(*) FROM newest n WHERE n.file_name = e.file_name) AS line_count,
    (SELECT count(*) FROM newest n WHERE n.file_name = e.file_name
        AND named <> e.sta AND named NOT IN (-999, -888)) AS foreign_lines,
    CASE WHEN sta IS NULL THEN 'unlisted' WHEN last_download IS NULL THEN 'missing'
        WHEN last_download < '2021-02-05' THEN 'stale' ELSE 'ok' END AS status
FROM expected e
"""

DOWNLOAD_CHANGES = """
SELECT file_name, downloaded_at, previous_at, len(texts) - kept AS added,
    len(earlier) - kept AS removed, kept
FROM (
    SELECT *, len(list_intersect(texts, earlier)) AS kept FROM (
        SELECT *, lag(downloaded_at) OVER w AS previous_at, coalesce(lag(texts) OVER w, []) earlier
        FROM (SELECT file_name, downloaded_at, list(DISTINCT line) AS texts
            FROM logger_lines GROUP BY ALL)
        WINDOW w AS (PARTITION BY file_name ORDER BY downloaded_at)))
"""

DOWNLOAD_COMPACTION = """
SELECT file_name, line, min(downloaded_at) AS first_seen,
    first(line_no ORDER BY downloaded_at, line_no) AS first_line_no,
    max(downloaded_at) AS last_seen, count(*) AS copies,
    max(downloaded_at) = max(max(downloaded_at)) OVER (PARTITION BY file_name) AS in_newest
FROM logger_lines GROUP BY file_name, line
"""

KEY_CONFLICTS = f"""
SELECT {sql.KEY}, count(DISTINCT [{sql.join_terms(MEASURES)}]) AS versions, count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    concat_ws(',', {sql.join_terms(MEASURES, _name_if_differing)}) AS differing
FROM {sql.records()} WHERE NOT {sql.IS_RAIN} AND {sql.VALID_KEY}
GROUP BY {sql.KEY} HAVING versions > 1
"""
