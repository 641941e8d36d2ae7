"""DuckDB reference queries for the alarm jobs."""

from sandglass.plans.shared_sql import (
    ALARM_MODE,
    END,
    ON_TIME,
    REPORT,
    START,
    covered,
    snapshot_subquery,
    utc_date,
    with_record,
    writes,
)

PENDING_COMPLETIONS = f"""
SELECT deadline_id, target_ms, target_ms + 500 AS fire_ms, label, device_id, {ALARM_MODE} AS alarm_mode
FROM deadlines LEFT JOIN roster USING (deadline_id) LEFT JOIN devices USING (device_id)
WHERE target_ms > {START}"""

ALARM_LEDGER = f"""
WITH {writes()}, {covered()},
showings AS (
    SELECT deadline_id, {START} AS as_of_ms, target_ms FROM deadlines
    UNION ALL
    SELECT deadline_id, event_ms, target_ms FROM writes WHERE op = 'upsert'
    UNION ALL
    SELECT deadline_id, as_of_ms, target_ms FROM {with_record("covered", "as_of_ms")}
)
SELECT deadline_id, target_ms + 500 AS fire_ms, count(*) AS n_armings, min(as_of_ms) AS first_armed_ms,
    max(as_of_ms) AS last_armed_ms, device_id, {ALARM_MODE} AS alarm_mode
FROM showings LEFT JOIN roster USING (deadline_id) LEFT JOIN devices USING (device_id)
WHERE target_ms > 0 AND target_ms > as_of_ms
GROUP BY ALL"""

COMPLETION_EVENTS = f"""
WITH {writes()}
SELECT seq, deadline_id, target_ms, fire_ms, coalesce(label, '') AS label FROM writes WHERE completes"""

EXPIRY_CORRECTIONS = f"""
WITH {writes()}, {writes(ON_TIME, "on_time")},
actual AS (SELECT seq, deadline_id, fire_ms FROM writes WHERE completes),
announced AS (SELECT seq, deadline_id, fire_ms FROM on_time WHERE completes)
SELECT *, 'add' AS correction FROM (FROM actual EXCEPT FROM announced)
UNION ALL
SELECT *, 'retract' FROM (FROM announced EXCEPT FROM actual)"""

STALE_ALARMS = f"""
WITH {writes()},
unreplaced AS (
    FROM writes WHERE arms
    QUALIFY coalesce(lead(event_ms) OVER (PARTITION BY deadline_id ORDER BY event_ms, seq) > fire_ms, true)
)
SELECT a.seq, a.deadline_id, a.fire_ms, min(w.event_ms) AS stale_since_ms,
    last(CASE WHEN w.op = 'upsert' AND w.target_ms > 0 THEN 'REACHED' ELSE 'UNCONFIGURED' END
        ORDER BY w.event_ms, w.seq) AS shown_status
FROM unreplaced a JOIN (FROM writes WHERE NOT arms) w
    ON w.deadline_id = a.deadline_id AND (w.event_ms, w.seq) > (a.event_ms, a.seq) AND w.event_ms <= a.fire_ms
WHERE a.fire_ms <= {END}
GROUP BY ALL"""

EXPIRY_DISPLAY_LAG = f"""
WITH {writes()}, {covered()}
SELECT seq, w.deadline_id, target_ms, refresh_id, kind, as_of_ms - target_ms AS lag_ms
FROM (FROM writes WHERE completes) w
LEFT JOIN covered c
    ON c.deadline_id = w.deadline_id AND as_of_ms >= target_ms AND as_of_ms < coalesce(next_ms, 1e18::BIGINT)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY as_of_ms, refresh_id) = 1"""

DELIVERIES = f"""{writes()},
deliveries AS (
    SELECT seq, w.device_id, fire_ms, min(as_of_ms - fire_ms) AS delay_ms
    FROM (FROM writes WHERE completes) w
    LEFT JOIN (FROM refreshes WHERE kind = 'target_reached') r
        ON r.deadline_id = w.deadline_id AND as_of_ms BETWEEN fire_ms AND fire_ms + 1800000
    GROUP BY ALL
)"""

ALARM_DELIVERY_REPORT = f"""
WITH {DELIVERIES},
platforms AS (
    SELECT coalesce(api_level, -1) AS level, {ALARM_MODE} AS alarm_mode, count(*) AS n_completions,
        count(delay_ms) AS n_delivered, list(delay_ms ORDER BY delay_ms NULLS LAST) AS delays
    FROM deliveries LEFT JOIN devices USING (device_id) GROUP BY ALL
)
SELECT level AS api_level, alarm_mode, n_completions, n_delivered,
    delays[(50 * n_delivered + 99) // 100] AS p50_ms, delays[(95 * n_delivered + 99) // 100] AS p95_ms
FROM platforms"""

ALARM_MESSAGE_AUDIT = f"""
WITH {writes()},
alarms AS (SELECT DISTINCT * FROM refreshes WHERE kind = 'target_reached' AND deadline_id IS NOT NULL)
SELECT refresh_id, deadline_id, as_of_ms, target_ms,
    CASE WHEN target_ms <= 0 OR target_ms <= last_event_ms THEN 'orphaned' WHEN target_ms > as_of_ms THEN 'early'
         WHEN target_ms = lag(CASE WHEN target_ms <= as_of_ms THEN target_ms END)
             OVER (PARTITION BY deadline_id ORDER BY as_of_ms, refresh_id) THEN 'repeated'
         ELSE 'useful' END AS verdict
FROM {with_record("alarms", "as_of_ms")}"""

ALARM_LOAD_PEAKS = f"""
WITH {writes()},
loads AS (
    SELECT target_ms + 500 AS fire_ms,
        count(*) OVER (ORDER BY target_ms RANGE BETWEEN CURRENT ROW AND 1799999 FOLLOWING) AS load
    FROM {snapshot_subquery(REPORT)} WHERE target_ms > {REPORT}
)
SELECT {utc_date("fire_ms")} AS fire_date, count(*) AS n_alarms, max(load) AS peak_load,
    first(fire_ms ORDER BY load DESC, fire_ms) AS peak_start_ms
FROM loads GROUP BY ALL"""

BATCH_EXPIRY_WAKEUPS = f"""
WITH RECURSIVE {writes()},
fires AS MATERIALIZED (SELECT device_id, fire_ms FROM writes WHERE completes AND device_id IS NOT NULL),
hops AS MATERIALIZED (
    SELECT DISTINCT a.device_id, a.fire_ms, b.fire_ms AS hop_ms
    FROM fires a ASOF JOIN fires b ON b.device_id = a.device_id AND b.fire_ms > a.fire_ms + 1800000
),
openers AS (
    SELECT device_id, min(fire_ms) AS fire_ms FROM fires GROUP BY device_id
    UNION ALL
    SELECT device_id, hop_ms FROM openers JOIN hops USING (device_id, fire_ms)
)
SELECT o.device_id, o.fire_ms AS first_fire_ms, max(f.fire_ms) AS wake_ms, count(*) AS n_completions
FROM openers o JOIN fires f ON f.device_id = o.device_id AND f.fire_ms BETWEEN o.fire_ms AND o.fire_ms + 1800000
GROUP BY ALL"""
