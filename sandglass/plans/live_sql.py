"""DuckDB reference queries for the final output of the streaming jobs."""

from sandglass.plans.shared_sql import (
    BOARD,
    END,
    ON_TIME,
    START,
    VALIDATED,
    covered,
    snapshot_subquery,
    utc_date,
    with_record,
    writes,
)

_EVER = 10**18

_MESSAGE_ON_TIME = "received_ms - as_of_ms <= 3600000"

_EXPIRING_STORED = f"""
    FROM deadlines d ANTI JOIN writes w ON w.deadline_id = d.deadline_id AND w.event_ms <= d.target_ms + 500
    WHERE target_ms > {START} AND target_ms + 500 <= {END}"""

# Fixed wall-clock time for the expected announcements: 2026-01-01T00:00Z.
CLOCK_MS = 1767225600000

COUNTDOWN_STREAM = f"""
WITH {writes(ON_TIME)}
SELECT cause, seq, {BOARD} FROM (
    SELECT op AS cause, seq, deadline_id, event_ms AS as_of_ms,
        coalesce(CASE WHEN op = 'upsert' THEN target_ms END, -1) AS target_ms, label
    FROM writes
    UNION ALL
    SELECT 'expiry', seq, deadline_id, fire_ms, target_ms, label FROM writes WHERE completes
    UNION ALL
    SELECT 'expiry', -1, deadline_id, target_ms + 500, target_ms, label {_EXPIRING_STORED}
)"""

REFRESH_ANSWERS_STREAM = f"""
WITH {writes(ON_TIME)}, {covered(_MESSAGE_ON_TIME)}
SELECT * EXCLUDE (display_label, display_text)
FROM (SELECT refresh_id, {BOARD} FROM {with_record("covered", "as_of_ms")})"""

DEADLINE_SERVICE_STREAM = f"""
WITH {VALIDATED},
offered AS (
    SELECT * RENAME (event_ms AS made_ms), greatest(event_ms, received_ms - 3600000) AS event_ms,
        (op = 'delete', source_id) AS seq
    FROM (
        SELECT 'requests' AS feed, seq AS source_id, event_ms, received_ms, deadline_id, 'upsert' AS op,
            target_ms, label
        FROM accepted
        UNION
        SELECT 'removal_feed', removal_id, event_ms, received_ms, deadline_id, 'delete', -1, ''
        FROM removal_feed WHERE deadline_id IS NOT NULL
    )
),
deadline_changes AS (
    FROM offered o ANTI JOIN offered newer
        ON newer.deadline_id = o.deadline_id AND newer.made_ms > o.made_ms
        AND (newer.event_ms, newer.seq) < (o.event_ms, o.seq)
),
both_feeds AS (SELECT 'refreshes' AS feed, * FROM refreshes UNION ALL SELECT 'host_messages', * FROM host_messages),
refreshes AS (
    SELECT * REPLACE (
        {{feed: feed, id: refresh_id}} AS refresh_id, greatest(as_of_ms, received_ms - 3600000) AS as_of_ms
    )
    FROM both_feeds
),
{writes()}, {covered()}
SELECT cause, feed, source_id, {BOARD} FROM (
    SELECT op AS cause, feed, source_id, deadline_id, event_ms AS as_of_ms, target_ms, label FROM writes
    UNION ALL
    SELECT 'expiry', feed, source_id, deadline_id, fire_ms, target_ms, label FROM writes WHERE completes
    UNION ALL
    SELECT 'expiry', 'deadlines', deadline_id, deadline_id, target_ms + 500, target_ms, label {_EXPIRING_STORED}
    UNION ALL
    SELECT 'message', refresh_id.feed, refresh_id.id, deadline_id, as_of_ms, target_ms, label
    FROM {with_record("covered", "as_of_ms")}
)"""

REQUEST_INTAKE_STREAM = f"""
WITH {VALIDATED} SELECT seq, event_ms, deadline_id, 'upsert' AS op, target_ms, label FROM accepted"""

DEADLINE_TABLE_STREAM = f"""
WITH {writes()} SELECT deadline_id, target_ms, label, last_seq, last_event_ms FROM {snapshot_subquery(_EVER)}"""

DUE_LOAD_STREAM = f"""
WITH {writes()}
SELECT {utc_date("target_ms")} AS due_date, count(*) AS n_deadlines
FROM {snapshot_subquery(_EVER)} WHERE target_ms > 0 GROUP BY ALL"""

MISSED_ALARM_STREAM = f"""
WITH {writes(ON_TIME)}
SELECT seq, deadline_id, device_id, fire_ms, fire_ms + 1800000 AS alert_ms
FROM writes w ANTI JOIN (FROM refreshes WHERE kind = 'target_reached' AND {_MESSAGE_ON_TIME}) r
    ON r.deadline_id = w.deadline_id AND r.as_of_ms BETWEEN w.fire_ms AND w.fire_ms + 1800000
WHERE completes AND alert_ms <= {END}"""

EDIT_SESSIONS_STREAM = f"""
WITH {writes(ON_TIME)},
marked AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY device_id ORDER BY event_ms) > 1800000 AS after_pause
    FROM writes WHERE device_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_ms) AS session FROM marked
)
SELECT device_id, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
    count(*) FILTER (op = 'upsert') AS n_upserts, count(*) FILTER (op = 'delete') AS n_deletes
FROM numbered GROUP BY device_id, session"""

WALL_CLOCK_EXPIRY_STREAM = f"""
WITH {writes()}
FROM (
    SELECT seq, deadline_id, target_ms, fire_ms, coalesce(label, '') AS label
    FROM writes WHERE arms AND (next_ms IS NULL OR next_ms > fire_ms)
    UNION ALL
    SELECT NULL, deadline_id, target_ms, target_ms + 500, label
    FROM deadlines d ANTI JOIN writes w ON w.deadline_id = d.deadline_id AND w.event_ms <= d.target_ms + 500
    WHERE target_ms > {START}
)
WHERE fire_ms <= {CLOCK_MS}"""
