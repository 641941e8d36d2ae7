"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries run over views named after the input tables. They define expected results with plain joins
and window functions, favoring clarity over scalability, and share no code with the jobs.
"""

START = 1727740800000  # 2024-10-01T00:00Z
REPORT = 1729555200000  # 2024-10-22T00:00Z
END = 1731369600000  # 2024-11-12T00:00Z

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\p{Z}]"

ON_TIME = "received_ms - event_ms <= 3600000"

DISPLAY_LABEL = f"CASE WHEN label IS NULL OR regexp_full_match(label, '{WHITESPACE_PATTERN}*') THEN 'COUNTDOWN' ELSE label END"

STATUS = "CASE WHEN target_ms <= 0 THEN 'UNCONFIGURED' WHEN target_ms <= as_of_ms THEN 'REACHED' ELSE 'RUNNING' END"

BOARD = f"""
    deadline_id, as_of_ms, target_ms, {STATUS} AS status,
    CASE WHEN target_ms <= 0 THEN 'TAP TO SET' ELSE {DISPLAY_LABEL} END AS display_label,
    CASE WHEN status = 'RUNNING' THEN target_ms - as_of_ms END AS remaining_ms,
    CASE status
        WHEN 'REACHED' THEN 'EVENT REACHED'
        WHEN 'RUNNING' THEN
            printf('%d:%02d:%02d', remaining_ms // 3600000, remaining_ms // 60000 % 60, remaining_ms // 1000 % 60)
    END AS display_text"""

ALARM_MODE = """
    CASE WHEN api_level < 31 OR exact_allowed THEN 'exact'
         WHEN api_level >= 31 AND NOT exact_allowed THEN 'inexact' ELSE 'unknown' END"""

# Exclude legacy time zone names that DuckDB accepts but IANA does not define.
ZONES = """
zones AS (
    SELECT name AS zone FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) <> 3 OR name IN
        ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)"""

VALIDATED = f"""{ZONES},
typed AS MATERIALIZED (
    SELECT DISTINCT requests.*, zone,
        CASE WHEN local_year BETWEEN 1 AND 9999 AND local_hour BETWEEN 0 AND 23 AND local_minute BETWEEN 0 AND 59
             THEN try(make_timestamp(local_year, local_month, local_day, local_hour, local_minute, 0))
        END AS local_time
    FROM requests LEFT JOIN zones ON zone = zone_name
),
validated AS (
    SELECT *, epoch_ms(timezone(zone, local_time)) AS target_ms,
        regexp_replace(substring(coalesce(raw_label, ''), 1, 24), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS label,
        CASE WHEN deadline_id IS NULL THEN 'INVALID_ID' WHEN target_ms IS NULL THEN 'INVALID_TIME'
             WHEN target_ms <= event_ms THEN 'NOT_FUTURE' ELSE 'ACCEPTED' END AS outcome
    FROM typed
),
accepted AS (SELECT * FROM validated WHERE outcome = 'ACCEPTED')"""

IS_LATEST_PER_ID = (
    "row_number() OVER (PARTITION BY deadline_id ORDER BY event_ms DESC, seq DESC) = 1"
)


def utc_date(ms_expr: str) -> str:
    """Return SQL that converts an epoch-millisecond expression to a UTC date."""
    return f"epoch_ms({ms_expr})::DATE"


def local_time(ms_expr: str, zone_expr: str) -> str:
    """Return SQL that converts an epoch-millisecond expression to a local timestamp in the given time zone."""
    return f"timezone({zone_expr}, timezone('UTC', epoch_ms({ms_expr})))"


def writes(condition: str = "true", cte_name: str = "writes") -> str:
    """Build a CTE of deduplicated upserts and deletes matching ``condition``, each with its id's next change."""
    return f"""
{cte_name} AS (
    SELECT *, target_ms + 500 AS fire_ms,
        coalesce(op = 'upsert' AND target_ms > 0 AND target_ms > event_ms, false) AS arms,
        lead(event_ms) OVER id AS next_ms, lead(op) OVER id AS next_op, lead(target_ms) OVER id AS next_target_ms,
        arms AND fire_ms <= {END} AND (next_ms IS NULL OR next_ms > fire_ms) AS completes
    FROM (SELECT DISTINCT * FROM deadline_changes WHERE op IN ('upsert', 'delete') AND {condition})
    WINDOW id AS (PARTITION BY deadline_id ORDER BY event_ms, seq)
)"""


def with_record(relation: str, as_of_ms: str | int) -> str:
    """Build a subquery joining each row to its id's record as of ``as_of_ms``. Requires the ``writes`` CTE."""
    return f"""(
    SELECT p.* EXCLUDE (probe_ms), coalesce(w.op = 'upsert', d.deadline_id IS NOT NULL) AS has_record,
        coalesce(CASE WHEN w.op IS NULL THEN d.target_ms WHEN w.op = 'upsert' THEN w.target_ms END, -1) AS target_ms,
        coalesce(CASE WHEN w.op IS NULL THEN d.label WHEN w.op = 'upsert' THEN w.label END, '') AS label,
        w.seq AS last_seq, w.event_ms AS last_event_ms
    FROM (SELECT *, {as_of_ms} AS probe_ms FROM {relation}) p
    LEFT JOIN deadlines d ON d.deadline_id = p.deadline_id
    ASOF LEFT JOIN (FROM writes WHERE next_ms IS DISTINCT FROM event_ms) w
        ON w.deadline_id = p.deadline_id AND w.event_ms <= p.probe_ms
)"""


def snapshot_subquery(as_of_ms: int) -> str:
    """Build a subquery of all records as of ``as_of_ms``. Requires the ``writes`` CTE."""
    ids_subquery = (
        "(SELECT deadline_id FROM deadlines UNION SELECT deadline_id FROM writes)"
    )
    return f"(FROM {with_record(ids_subquery, as_of_ms)} WHERE has_record)"


def covered(condition: str = "true") -> str:
    """Build CTEs that expand each distinct message matching ``condition`` to one row per id it applies to."""
    return f"""
messages AS (
    SELECT DISTINCT * FROM refreshes WHERE kind IN ('refresh', 'update', 'target_reached', 'boot') AND {condition}
),
covered AS (
    SELECT refresh_id, as_of_ms, kind, deadline_id FROM messages WHERE kind <> 'boot' AND deadline_id IS NOT NULL
    UNION ALL
    SELECT refresh_id, as_of_ms, kind, roster.deadline_id
    FROM messages JOIN roster USING (device_id) WHERE kind = 'boot' OR messages.deadline_id IS NULL
)"""
