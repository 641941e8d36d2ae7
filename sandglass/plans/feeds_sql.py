"""The results of the feed reports as DuckDB SQL."""

from sandglass.plans.shared_sql import WHITESPACE_PATTERN, utc_date

CHANGE_FEED_AUDIT = f"""
SELECT {utc_date("received_ms")} AS received_date, count(*) AS n_rows, count(DISTINCT seq) AS n_changes,
    count(DISTINCT seq) FILTER (received_ms - event_ms > 3600000) AS n_late,
    count(DISTINCT seq) FILTER (received_ms < event_ms) AS n_clock_ahead,
    count(DISTINCT seq) FILTER (op = 'upsert') AS n_upserts,
    count(DISTINCT seq) FILTER (op = 'delete') AS n_deletes,
    count(DISTINCT seq) FILTER (op = 'upsert' AND (target_ms IS NULL OR target_ms <= 0)) AS n_unset_targets,
    count(DISTINCT seq) FILTER (op = 'upsert' AND target_ms > 0 AND target_ms <= event_ms) AS n_past_targets,
    count(DISTINCT seq) FILTER (op = 'upsert' AND target_ms > 0 AND target_ms % 60000 <> 0) AS n_off_minute,
    count(DISTINCT seq) FILTER (
        op = 'upsert' AND (label IS NULL OR length(label) > 24 OR regexp_matches(label, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$'))
    ) AS n_bad_labels
FROM deadline_changes GROUP BY ALL"""

CHANGE_DISORDER_PROFILE = """
WITH changes AS (
    SELECT deadline_id,
        max(event_ms) OVER (ORDER BY received_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_ms
            AS disorder_ms
    FROM (SELECT DISTINCT * FROM deadline_changes)
)
SELECT wait_ms, count(deadline_id) AS n_behind, count(DISTINCT deadline_id) AS n_ids,
    n_behind / (SELECT nullif(count(*), 0) FROM changes) AS share_behind
FROM (SELECT unnest([0, 60000, 600000, 3600000, 21600000, 86400000])::BIGINT AS wait_ms)
LEFT JOIN changes ON disorder_ms > wait_ms
GROUP BY wait_ms"""

FEED_SILENCE_PROFILE = """
WITH arrivals AS (
    SELECT 'deadline_changes' AS feed, received_ms FROM deadline_changes
    UNION ALL SELECT 'requests', received_ms FROM requests
    UNION ALL SELECT 'removal_feed', received_ms FROM removal_feed
    UNION ALL SELECT 'refreshes', received_ms FROM refreshes
    UNION ALL SELECT 'host_messages', received_ms FROM host_messages
), ends AS (
    SELECT unnest(['deadline_changes', 'requests', 'removal_feed', 'refreshes', 'host_messages']), ms
    FROM (SELECT unnest([min(received_ms), max(received_ms)]) AS ms FROM arrivals)
), pauses AS (
    SELECT feed, received_ms - lag(received_ms) OVER (PARTITION BY feed ORDER BY received_ms) AS pause_ms
    FROM (FROM arrivals UNION ALL FROM ends)
)
SELECT feed, limit_ms, count(*) FILTER (pause_ms > limit_ms) AS n_silences,
    coalesce(max(pause_ms) FILTER (pause_ms > limit_ms), 0) AS longest_ms,
    sum(greatest(pause_ms - limit_ms, 0))::BIGINT AS beyond_ms
FROM (SELECT *, unnest([60000, 600000, 3600000, 21600000, 86400000])::BIGINT AS limit_ms FROM pauses)
GROUP BY feed, limit_ms"""

# The true values that the job estimates.
EXACT_ACTIVE_COUNTS = f"""
WITH active AS (SELECT DISTINCT {utc_date("event_ms")} AS day, deadline_id, device_id FROM deadline_changes)
SELECT event_date,
    count(DISTINCT deadline_id) FILTER (day = event_date) AS ids_day,
    count(DISTINCT device_id) FILTER (day = event_date) AS devices_day,
    count(DISTINCT deadline_id) AS ids_week, count(DISTINCT device_id) AS devices_week
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date"""

BUSIEST_DEADLINES = """
SELECT feed, deadline_id, count(*) AS n_rows
FROM (
    SELECT 'deadline_changes' AS feed, deadline_id FROM deadline_changes
    UNION ALL SELECT 'requests', deadline_id FROM requests
    UNION ALL SELECT 'refreshes', deadline_id FROM refreshes
)
WHERE deadline_id IS NOT NULL
GROUP BY feed, deadline_id
QUALIFY 500 * n_rows >= sum(count(*)) OVER (PARTITION BY feed)"""
