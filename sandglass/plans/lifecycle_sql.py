"""DuckDB reference queries for the lifecycle reports."""

from sandglass.plans.shared_sql import END, ZONES, local_time, utc_date, writes

DEADLINE_OUTCOMES = f"""
WITH {writes(f"event_ms <= {END}")}
SELECT seq, deadline_id,
    CASE WHEN NOT arms THEN 'never_ran'
         WHEN completes THEN 'completed'
         WHEN next_ms IS NULL OR next_ms > fire_ms THEN 'pending'
         WHEN next_op = 'delete' OR next_target_ms IS NULL OR next_target_ms <= 0 THEN 'cancelled'
         WHEN next_target_ms > target_ms THEN 'postponed'
         WHEN next_target_ms < target_ms THEN 'advanced'
         ELSE 'resaved' END AS outcome,
    CASE WHEN completes THEN fire_ms WHEN outcome NOT IN ('never_ran', 'pending') THEN next_ms END AS ended_ms
FROM writes WHERE op = 'upsert'"""

RESCHEDULE_DRIFT = f"""
WITH {writes()},
moves AS (
    SELECT deadline_id, next_target_ms - target_ms AS shift_ms,
        row_number() OVER (PARTITION BY deadline_id ORDER BY event_ms, seq) AS place
    FROM writes
    QUALIFY op = 'upsert' AND next_op = 'upsert' AND target_ms > 0 AND next_target_ms > 0
        AND next_target_ms <> target_ms AND target_ms > next_ms
),
streaks AS (
    SELECT deadline_id, count(*) AS length
    FROM (
        SELECT deadline_id, place - row_number() OVER (PARTITION BY deadline_id ORDER BY place) AS streak
        FROM moves WHERE shift_ms > 0
    )
    GROUP BY deadline_id, streak
)
SELECT deadline_id, count(*) FILTER (shift_ms > 0) AS n_postponed, count(*) FILTER (shift_ms < 0) AS n_advanced,
    sum(shift_ms)::BIGINT AS net_shift_ms,
    (SELECT coalesce(max(length), 0) FROM streaks WHERE streaks.deadline_id = moves.deadline_id) AS longest_streak
FROM moves GROUP BY deadline_id"""

REARM_AFTER_EXPIRY = f"""
WITH {writes()},
classed AS (SELECT *, coalesce(next_op = 'upsert' AND next_target_ms > next_ms, false) AS rearmed FROM writes)
SELECT {utc_date("fire_ms")} AS fire_date, count(*) AS n_completions, count(*) FILTER (rearmed) AS n_rearmed,
    count(*) FILTER (next_op = 'delete') AS n_deleted,
    count(*) FILTER (next_op = 'upsert' AND NOT rearmed) AS n_other,
    count(*) FILTER (next_op IS NULL) AS n_untouched,
    quantile_disc(next_ms - fire_ms, 0.5) FILTER (rearmed) AS median_rearm_ms
FROM classed WHERE completes GROUP BY ALL"""

RECURRING_DEADLINE_SERIES = f"""
WITH {writes()}, {ZONES},
zoned AS (
    SELECT deadline_id, event_ms, seq, target_ms, coalesce(zone, 'UTC') AS zone
    FROM writes JOIN roster USING (deadline_id) LEFT JOIN devices ON devices.device_id = roster.device_id
        LEFT JOIN zones ON zone = zone_name
    WHERE completes
),
steps AS (
    SELECT *, lag(target_ms) OVER id AS from_ms, row_number() OVER id AS place,
        CASE WHEN shown::TIME = (lag(shown) OVER id)::TIME THEN shown::DATE - (lag(shown) OVER id)::DATE END AS days
    FROM (SELECT *, date_trunc('minute', {local_time("target_ms", "zone")}) AS shown FROM zoned)
    WINDOW id AS (PARTITION BY deadline_id ORDER BY event_ms, seq)
)
SELECT deadline_id, min(from_ms) AS first_target_ms, max(target_ms) AS last_target_ms, days::INT AS period_days,
    count(*) + 1 AS n_completions, epoch_ms(timezone(zone, max(shown) + to_days(days::INT))) AS next_target_ms
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY deadline_id, days ORDER BY place) AS run FROM steps WHERE days > 0
)
GROUP BY deadline_id, zone, days, run HAVING n_completions >= 3"""

DEADLINE_SURVIVAL = f"""
WITH {writes(f"event_ms <= {END}")},
births AS (
    FROM writes ANTI JOIN deadlines USING (deadline_id) WHERE op = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY deadline_id ORDER BY event_ms, seq) = 1
),
lives AS (
    SELECT b.deadline_id, b.event_ms AS born_ms, min(d.event_ms) AS deleted_ms
    FROM births b LEFT JOIN (FROM writes WHERE op = 'delete') d
        ON d.deadline_id = b.deadline_id AND (d.event_ms, d.seq) > (b.event_ms, b.seq)
    GROUP BY ALL
),
ages AS (
    SELECT ((coalesce(deleted_ms, {END}) - born_ms) // 86400000)::INT AS age_days,
        (sum(count(*)) OVER (ORDER BY age_days DESC))::BIGINT AS n_at_risk,
        count(deleted_ms) AS n_deleted, count(*) - count(deleted_ms) AS n_censored
    FROM lives GROUP BY age_days
)
SELECT *, product(1 - n_deleted / n_at_risk) OVER (ORDER BY age_days) AS survival FROM ages"""

# Exact lead times, used to check the job's approximate quantiles.
LEAD_TIMES = f"""
WITH {writes()}
SELECT coalesce(zone_name, 'unknown') AS zone_name, list(target_ms - event_ms ORDER BY target_ms - event_ms) AS leads
FROM writes LEFT JOIN devices USING (device_id) WHERE arms GROUP BY ALL"""
