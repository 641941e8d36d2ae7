"""DuckDB reference queries for the fleet reports."""

from sandglass.plans.shared_sql import (
    END,
    REPORT,
    DISPLAY_LABEL,
    WHITESPACE_PATTERN,
    START,
    STATUS,
    ZONES,
    local_time,
    with_record,
    writes,
)

# Status transitions occur only at a change event or a target time, so evaluate the status at those timestamps.
_INTERVALS = f"""{writes()},
moments AS (
    FROM (
        SELECT deadline_id, {START} AS as_of_ms FROM roster
        UNION SELECT deadline_id, event_ms FROM writes
        UNION SELECT deadline_id, target_ms FROM writes
        UNION SELECT deadline_id, target_ms FROM deadlines
    ) JOIN roster USING (deadline_id)
    WHERE as_of_ms >= {START} AND as_of_ms < {END}
),
turns AS (
    SELECT deadline_id, device_id, as_of_ms AS from_ms, {STATUS} AS status
    FROM {with_record("moments", "as_of_ms")}
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY deadline_id ORDER BY as_of_ms)
),
intervals AS (
    SELECT *, lead(from_ms, 1, {END}) OVER (PARTITION BY deadline_id ORDER BY from_ms) AS to_ms FROM turns
)"""

STATUS_INTERVALS = (
    f"WITH {_INTERVALS} SELECT deadline_id, from_ms, to_ms, status FROM intervals"
)

STATUS_COUNTS_BY_TICK = f"""
WITH {_INTERVALS}
SELECT as_of_ms, count(*) FILTER (status = 'UNCONFIGURED') AS n_unconfigured,
    count(*) FILTER (status = 'REACHED') AS n_reached, count(*) FILTER (status = 'RUNNING') AS n_running
FROM range({START}, {END}, 1800000) ticks(as_of_ms) LEFT JOIN intervals ON from_ms <= as_of_ms AND as_of_ms < to_ms
GROUP BY as_of_ms"""

PEAK_RUNNING_PER_DEVICE = f"""
WITH {_INTERVALS},
steps AS (
    SELECT device_id, unnest([from_ms, to_ms]) AS at_ms, unnest([1, -1]) AS step FROM intervals WHERE status = 'RUNNING'
),
levels AS (
    SELECT device_id, at_ms, sum(sum(step)) OVER device AS level, lead(at_ms) OVER device - at_ms AS held_ms
    FROM steps GROUP BY device_id, at_ms WINDOW device AS (PARTITION BY device_id ORDER BY at_ms)
)
SELECT device_id, coalesce(max(level), 0)::BIGINT AS peak_running, first(at_ms ORDER BY level DESC, at_ms) AS peak_ms,
    coalesce(sum(held_ms), 0)::BIGINT AS busy_ms
FROM (SELECT DISTINCT device_id FROM roster) LEFT JOIN (FROM levels WHERE level > 0) USING (device_id)
GROUP BY device_id"""

TIME_LEFT_REPORT = f"""
WITH {writes()}
SELECT coalesce(zone_name, 'unknown') AS zone_name,
    CASE WHEN target_ms <= 0 THEN 'unconfigured' WHEN target_ms <= {REPORT} THEN 'reached'
         WHEN target_ms - {REPORT} <= 3600000 THEN 'hour' WHEN target_ms - {REPORT} <= 24 * 3600000 THEN 'day'
         WHEN target_ms - {REPORT} <= 168 * 3600000 THEN 'week' ELSE 'later' END AS band,
    count(*) AS n_ids, count(*) / sum(count(*)) OVER (PARTITION BY coalesce(zone_name, 'unknown')) AS zone_share
FROM {with_record("roster", REPORT)} LEFT JOIN devices USING (device_id)
GROUP BY 1, 2"""

DUE_CALENDAR = f"""
WITH {ZONES}, {writes()}
SELECT {local_time("target_ms", "coalesce(zone, 'UTC')")}::DATE AS due_date, count(*) AS n_deadlines,
    count(DISTINCT device_id) AS n_devices, (sum(count(*)) OVER (ORDER BY due_date))::BIGINT AS n_due_by
FROM {with_record("roster", REPORT)} LEFT JOIN devices USING (device_id) LEFT JOIN zones ON zone = zone_name
WHERE target_ms > {REPORT}
GROUP BY due_date"""

NEXT_DUE_PER_DEVICE = f"""
WITH {writes()}
SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY target_ms, deadline_id))::INT AS due_rank,
    deadline_id, target_ms, target_ms - {REPORT} AS remaining_ms, {DISPLAY_LABEL} AS display_label
FROM {with_record("roster", REPORT)}
WHERE target_ms > {REPORT}
QUALIFY due_rank <= 3"""

TOP_LABELS_PER_ZONE = f"""
WITH counted AS (
    SELECT coalesce(zone_name, 'unknown') AS zone_name, {DISPLAY_LABEL} AS display_label,
        count(DISTINCT device_id) AS n_devices, count(DISTINCT seq) AS n_saves
    FROM deadline_changes LEFT JOIN devices USING (device_id)
    WHERE op = 'upsert' AND target_ms > 0 AND device_id IS NOT NULL
    GROUP BY ALL
)
SELECT zone_name,
    (row_number() OVER (PARTITION BY zone_name ORDER BY n_devices DESC, n_saves DESC, display_label))::INT
        AS label_rank,
    display_label, n_devices, n_saves
FROM counted QUALIFY label_rank <= 10"""

SHARED_OCCASION_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT device_id, target_ms, label FROM roster JOIN deadlines USING (deadline_id)
    WHERE target_ms > 0 AND NOT regexp_full_match(label, '{WHITESPACE_PATTERN}*')
),
links AS MATERIALIZED (
    SELECT DISTINCT a.device_id, b.device_id AS peer FROM holders a JOIN holders b USING (target_ms, label)
),
reach AS (
    SELECT DISTINCT device_id, device_id AS origin FROM roster
    UNION
    SELECT peer, origin FROM reach JOIN links USING (device_id) WHERE origin < peer
)
SELECT device_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY device_id"""
