"""DuckDB reference queries for the jobs that maintain the deadline table."""

from sandglass.plans.shared_sql import (
    END,
    IS_LATEST_PER_ID,
    REPORT,
    snapshot_subquery,
    writes,
)

DEADLINE_IO = "SELECT deadline_id, target_ms, label FROM deadlines"

LOOKUP_DEADLINES = """
SELECT deadline_id, device_id, coalesce(d.target_ms, -1) AS target_ms, coalesce(d.label, '') AS label,
    d.deadline_id IS NOT NULL AS has_record
FROM roster LEFT JOIN deadlines d USING (deadline_id)"""

UPSERT_DEADLINES = f"""
WITH saved AS (
    SELECT deadline_id, coalesce(target_ms, -1) AS target_ms, coalesce(label, '') AS label
    FROM deadline_changes WHERE op = 'upsert' QUALIFY {IS_LATEST_PER_ID}
)
SELECT * FROM saved
UNION ALL
SELECT deadline_id, target_ms, label FROM deadlines ANTI JOIN saved USING (deadline_id)"""

DELETE_DEADLINES = "SELECT deadline_id, target_ms, label FROM deadlines ANTI JOIN removals USING (deadline_id)"

SNAPSHOT_AS_OF = f"WITH {writes()} SELECT deadline_id, target_ms, label, last_seq FROM {snapshot_subquery(REPORT)}"

SNAPSHOT_DIFF = f"""
WITH {writes()}
SELECT deadline_id,
    CASE WHEN o.deadline_id IS NULL THEN 'inserted' WHEN n.deadline_id IS NULL THEN 'deleted'
         WHEN o.target_ms <> n.target_ms THEN 'retargeted' ELSE 'relabelled' END AS difference,
    o.target_ms AS old_target_ms, o.label AS old_label, n.target_ms AS new_target_ms, n.label AS new_label
FROM {snapshot_subquery(REPORT)} o FULL JOIN {snapshot_subquery(END)} n USING (deadline_id)
WHERE o.target_ms IS DISTINCT FROM n.target_ms OR o.label IS DISTINCT FROM n.label"""

DEADLINE_HISTORY = f"""
WITH {writes()},
states AS (
    SELECT deadline_id, NULL::BIGINT AS event_ms, target_ms, label FROM deadlines
    UNION ALL
    SELECT deadline_id, event_ms,
        CASE WHEN op = 'upsert' THEN coalesce(target_ms, -1) END, CASE WHEN op = 'upsert' THEN coalesce(label, '') END
    FROM writes WHERE next_ms IS DISTINCT FROM event_ms
),
turns AS (
    FROM states WINDOW id AS (PARTITION BY deadline_id ORDER BY event_ms NULLS FIRST)
    QUALIFY target_ms IS DISTINCT FROM lag(target_ms) OVER id OR label IS DISTINCT FROM lag(label) OVER id
)
SELECT deadline_id, count(target_ms) OVER id AS version_no, target_ms, label,
    event_ms AS valid_from_ms, lead(event_ms) OVER id AS valid_to_ms
FROM turns WINDOW id AS (PARTITION BY deadline_id ORDER BY event_ms NULLS FIRST)
QUALIFY target_ms IS NOT NULL"""

COMPACT_CHANGE_LOG = f"""
WITH {writes()}
SELECT seq, event_ms, deadline_id, op, target_ms, label, device_id, received_ms
FROM writes
WHERE event_ms > {REPORT}
    OR (next_ms IS NULL OR next_ms > {REPORT})
    AND (op = 'upsert' OR deadline_id IN (SELECT deadline_id FROM deadlines))"""

PURGE_ORPHAN_RECORDS = f"""
WITH {writes()}
SELECT deadline_id, target_ms, label, last_event_ms AS last_saved_ms, target_ms > {END} AS still_running
FROM {snapshot_subquery(END)} ANTI JOIN roster USING (deadline_id)"""

MERGE_CHANGE_BATCHES = f"""
WITH {writes()},
batched AS (SELECT *, date_trunc('week', epoch_ms(received_ms))::DATE AS week_start FROM writes),
weeks AS (
    SELECT week_start, count(*) AS n_changes, count(*) FILTER ((event_ms, seq) < newest_before) AS n_outdated
    FROM (
        SELECT *, max((event_ms, seq)) OVER (
            PARTITION BY deadline_id ORDER BY week_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS newest_before
        FROM batched
    )
    GROUP BY week_start
),
states AS (
    SELECT deadline_id, DATE '-infinity' AS since, (0, 0::BIGINT, 0::BIGINT) AS place,
        {{'target_ms': target_ms, 'label': label}} AS record
    FROM deadlines
    UNION ALL
    SELECT deadline_id, week_start, (1, event_ms, seq),
        CASE WHEN op = 'upsert' THEN {{'target_ms': coalesce(target_ms, -1), 'label': coalesce(label, '')}} END
    FROM batched
),
compared AS (
    SELECT week_start, deadline_id,
        last(record ORDER BY place) FILTER (since < week_start) AS old, last(record ORDER BY place) AS new
    FROM weeks JOIN states ON since <= week_start
    GROUP BY ALL
)
SELECT week_start, n_changes, n_outdated,
    count(new) FILTER (old IS NULL) AS n_inserted, count(*) FILTER (old <> new) AS n_updated,
    count(old) FILTER (new IS NULL) AS n_deleted, count(new) AS n_records
FROM weeks JOIN compared USING (week_start)
GROUP BY ALL"""
