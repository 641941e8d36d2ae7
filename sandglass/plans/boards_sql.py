"""DuckDB reference queries for the board jobs."""

from sandglass.plans.shared_sql import (
    BOARD,
    REPORT,
    START,
    covered,
    with_record,
    writes,
)

COUNTDOWN_BOARD = f"""
SELECT {BOARD} FROM (
    SELECT deadline_id, {START} AS as_of_ms, coalesce(target_ms, -1) AS target_ms, label
    FROM roster LEFT JOIN deadlines USING (deadline_id)
)"""

ORDER_DEADLINE_BOARD = f"""
SELECT {BOARD} FROM (
    SELECT o_orderkey AS deadline_id, 896704496789 AS as_of_ms, o_orderpriority AS label,
        CASE WHEN o_orderdate IS NULL OR o_orderstatus = 'P' THEN -1
             ELSE epoch_ms(date_trunc('millisecond', o_orderdate) + INTERVAL 30 DAYS) END AS target_ms
    FROM orders
)"""

REFRESH_BOARDS = f"""
WITH {writes()}, {covered()}
SELECT refresh_id, {BOARD} FROM {with_record("covered", "as_of_ms")}"""

BOOT_RESYNC = f"""
WITH {writes()},
boots AS (SELECT DISTINCT refresh_id, device_id, as_of_ms FROM refreshes WHERE kind = 'boot'),
asked AS (FROM boots LEFT JOIN roster USING (device_id))
SELECT refresh_id, device_id, as_of_ms,
    count(deadline_id) FILTER (target_ms <= 0) AS n_unconfigured,
    count(deadline_id) FILTER (target_ms > 0 AND target_ms <= as_of_ms) AS n_reached,
    count(deadline_id) FILTER (target_ms > 0 AND target_ms > as_of_ms) AS n_rearmed,
    min(target_ms + 500) FILTER (target_ms > 0 AND target_ms > as_of_ms) AS next_fire_ms
FROM {with_record("asked", "as_of_ms")}
GROUP BY ALL"""

PERIODIC_BOARDS = f"""
WITH {writes()},
asked AS (SELECT deadline_id, unnest(range({REPORT}, {REPORT} + 86400000, 1800000)) AS as_of_ms FROM roster)
SELECT {BOARD} FROM {with_record("asked", "as_of_ms")}"""
