"""DuckDB reference queries for the form jobs."""

from sandglass.plans.shared_sql import (
    END,
    IS_LATEST_PER_ID,
    VALIDATED,
    ZONES,
    local_time,
    utc_date,
    with_record,
    writes,
)


def _form_subquery(relation: str, now_ms: str) -> str:
    """Build a subquery that adds the form fields to a relation with a target, label and zone name."""
    return f"""(
    SELECT * REPLACE (CASE WHEN configured THEN label ELSE '' END AS label),
        year(day)::INT AS local_year, month(day)::INT AS local_month, day(day)::INT AS local_day,
        hour(moment)::INT AS local_hour, minute(moment)::INT AS local_minute
    FROM (
        SELECT *, target_ms > 0 AS configured,
            CASE WHEN configured THEN {local_time("target_ms", "zone")} END AS moment,
            CASE WHEN configured THEN moment::DATE ELSE {local_time(now_ms, "zone")}::DATE + 7 END AS day
        FROM {relation} LEFT JOIN zones ON zone = zone_name
    )
)"""


_FORM_FIELDS = "local_year, local_month, local_day, local_hour, local_minute, label"

EDIT_DEFAULTS = f"""
WITH {ZONES},
records AS (
    SELECT deadline_id, coalesce(target_ms, -1) AS target_ms, label, zone_name
    FROM roster LEFT JOIN deadlines USING (deadline_id) LEFT JOIN devices USING (device_id)
)
SELECT deadline_id, {_FORM_FIELDS} FROM {_form_subquery("records", "epoch_ms(TIMESTAMP '2024-10-01 13:30:00')")}"""

PREFILL_OPENED_FORMS = f"""
WITH {ZONES}, {writes()},
openings AS (SELECT DISTINCT * FROM form_opens WHERE deadline_id IS NOT NULL)
SELECT open_id, deadline_id, event_ms, configured, {_FORM_FIELDS}
FROM {_form_subquery(with_record("openings", "event_ms"), "event_ms")}"""

RESOLVE_REQUESTS = f"WITH {VALIDATED} SELECT seq, event_ms, deadline_id, target_ms, label FROM validated"

VALIDATE_REQUESTS = f"WITH {VALIDATED} SELECT seq, event_ms, deadline_id, target_ms, outcome FROM validated"

SAVE_DEADLINES = f"""
WITH {VALIDATED},
saved AS (SELECT deadline_id, target_ms, label, seq AS saved_seq FROM accepted QUALIFY {IS_LATEST_PER_ID})
SELECT * FROM saved
UNION ALL
SELECT deadline_id, target_ms, label, NULL FROM deadlines ANTI JOIN saved USING (deadline_id)"""

REPLAY_RAW_INTAKE = f"""
WITH {VALIDATED},
saves AS (
    SELECT *, target_ms + 500 AS fire_ms,
        lead(event_ms) OVER (PARTITION BY deadline_id ORDER BY event_ms, seq) AS next_ms
    FROM accepted
)
SELECT seq, deadline_id, target_ms, fire_ms, label
FROM saves s ANTI JOIN removals r ON r.deadline_id = s.deadline_id AND r.event_ms BETWEEN s.event_ms AND s.fire_ms
WHERE fire_ms <= {END} AND (next_ms IS NULL OR next_ms > fire_ms)"""

REJECTION_REPORT = f"""
WITH {VALIDATED}
SELECT {utc_date("event_ms")} AS event_date, coalesce(zone_name, 'unknown') AS zone_name, count(*) AS n_requests,
    count(*) FILTER (outcome = 'INVALID_ID') AS n_invalid_id,
    count(*) FILTER (outcome = 'INVALID_TIME') AS n_invalid_time,
    count(*) FILTER (outcome = 'NOT_FUTURE') AS n_not_future,
    count(*) FILTER (outcome = 'ACCEPTED') AS n_accepted
FROM validated GROUP BY ALL"""

REQUEST_RETRY_RUNS = f"""
WITH {VALIDATED},
numbered AS (
    SELECT deadline_id, event_ms, seq, outcome = 'ACCEPTED' AS saved,
        count(*) FILTER (outcome = 'ACCEPTED') OVER (
            PARTITION BY deadline_id ORDER BY event_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run
    FROM validated WHERE deadline_id IS NOT NULL
)
SELECT first(seq ORDER BY event_ms, seq) AS first_seq, deadline_id, min(event_ms) AS first_ms,
    count(*) FILTER (NOT saved) AS n_rejected, max(seq) FILTER (saved) AS accepted_seq,
    max(event_ms) FILTER (saved) - min(event_ms) AS recovery_ms
FROM numbered GROUP BY deadline_id, run HAVING n_rejected > 0"""

FORM_ABANDONMENT = f"""
WITH {writes()},
openings AS (
    SELECT *, lead(event_ms) OVER (PARTITION BY deadline_id ORDER BY event_ms, open_id) AS reopened_ms
    FROM (SELECT DISTINCT * FROM form_opens WHERE deadline_id IS NOT NULL)
),
followed AS (
    SELECT open_id, o.event_ms, o.target_ms > 0 AS is_edit, min(w.event_ms - o.event_ms) AS save_ms
    FROM {with_record("openings", "event_ms")} o
    LEFT JOIN (FROM writes WHERE op = 'upsert') w ON w.deadline_id = o.deadline_id
        AND w.event_ms > o.event_ms AND w.event_ms <= least(o.event_ms + 1800000, reopened_ms)
    GROUP BY ALL
)
SELECT {utc_date("event_ms")} AS open_date, is_edit,
    count(save_ms) AS n_saved, count(*) - count(save_ms) AS n_abandoned, avg(save_ms) AS mean_save_ms
FROM followed GROUP BY ALL"""

CLOCK_CHANGE_AUDIT = f"""
WITH {VALIDATED},
readings AS (
    SELECT seq, deadline_id, zone_name, zone,
        epoch_ms(timezone(zone, local_time - INTERVAL 48 HOURS)) + 172800000 AS old_ms,
        epoch_ms(timezone(zone, local_time + INTERVAL 48 HOURS)) - 172800000 AS new_ms,
        {local_time("old_ms", "zone")} = local_time AS old_holds,
        {local_time("new_ms", "zone")} = local_time AS new_holds
    FROM typed
)
SELECT seq, deadline_id, zone_name, CASE WHEN old_holds THEN 'repeated' ELSE 'skipped' END AS finding,
    greatest(old_ms, new_ms) AS target_ms, least(old_ms, new_ms) AS other_ms,
    strftime({local_time("target_ms", "zone")}, '%H:%M') AS shown_time
FROM readings WHERE old_ms <> new_ms AND old_holds = new_holds"""

ZONE_SHIFT_AUDIT = f"""
WITH {VALIDATED},
saved AS (SELECT deadline_id, seq, target_ms, zone AS typed_zone FROM accepted QUALIFY {IS_LATEST_PER_ID}),
shown AS (
    SELECT saved.*, zone AS device_zone,
        {local_time("target_ms", "typed_zone")} AS typed_time, {local_time("target_ms", "zone")} AS shown_time
    FROM saved JOIN roster USING (deadline_id) JOIN devices USING (device_id) JOIN zones ON zone = zone_name
)
SELECT deadline_id, seq, target_ms, typed_zone, device_zone,
    trunc((epoch_ms(shown_time) - epoch_ms(typed_time)) / 60000)::INT AS shift_minutes,
    shown_time::DATE <> typed_time::DATE AS date_differs
FROM shown WHERE shift_minutes <> 0"""
