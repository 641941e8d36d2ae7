"""DuckDB queries for the ground truth used to evaluate the predictions."""

from sandglass.plans.alarms_sql import DELIVERIES
from sandglass.plans.shared_sql import END, writes

COMPLETION_CASES = f"""
WITH {writes()}
SELECT seq, deadline_id, event_ms, fire_ms, completes AS completed FROM writes WHERE arms AND fire_ms <= {END}"""

ALARM_DELAYS = f"WITH {DELIVERIES} SELECT seq, fire_ms, delay_ms FROM deliveries"

HOURLY_EXPIRIES = f"""
WITH {writes()}
SELECT hour_ms, count(fire_ms) AS n_actual
FROM range({END} - 336 * 3600000, {END}, 3600000) hours(hour_ms)
LEFT JOIN (FROM writes WHERE completes) ON fire_ms // 3600000 = hour_ms // 3600000
GROUP BY hour_ms"""
