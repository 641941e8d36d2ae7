"""DuckDB reference queries for the store dump jobs."""

from sandglass.plans.shared_sql import with_record, writes

_DUMP_RECORD_CTES = """
dumps AS (SELECT DISTINCT * FROM store_dumps),
entries AS (SELECT dump_id, unnest(entries, recursive := true), generate_subscripts(entries, 1) AS place FROM dumps),
keyed AS (
    SELECT *, try_cast(regexp_replace(entry_key, '^(target_millis_|label_)', '') AS BIGINT) AS deadline_id
    FROM entries
    WHERE entry_key IN ('target_millis_' || deadline_id, 'label_' || deadline_id)
    QUALIFY place = max(place) OVER (PARTITION BY dump_id, entry_key)
),
held AS (
    SELECT dump_id, deadline_id,
        coalesce(max(long_value) FILTER (entry_key LIKE 'target%'), -1) AS dump_target_ms,
        coalesce(max(text_value) FILTER (entry_key LIKE 'label%'), '') AS dump_label
    FROM keyed GROUP BY ALL
)"""

_IS_LATEST = "row_number() OVER (PARTITION BY device_id ORDER BY dumped_ms DESC, dump_id DESC) = 1"

IMPORT_STORE_DUMPS = f"""
WITH {_DUMP_RECORD_CTES},
latest AS (FROM dumps QUALIFY {_IS_LATEST})
SELECT device_id, deadline_id, dump_target_ms AS target_ms, dump_label AS label FROM latest JOIN held USING (dump_id)"""

EXPORT_STORE_ENTRIES = """
WITH placed AS (FROM deadlines LEFT JOIN roster USING (deadline_id))
SELECT 'target_millis_' || deadline_id AS entry_key, device_id, target_ms AS long_value, NULL::VARCHAR AS text_value
FROM placed
UNION ALL
SELECT 'label_' || deadline_id, device_id, NULL, label FROM placed"""

RECONCILE_STORE_DUMPS = f"""
WITH {writes()}, {_DUMP_RECORD_CTES},
ids AS (
    SELECT dump_id, deadline_id FROM held
    UNION
    SELECT dump_id, deadline_id FROM dumps JOIN roster USING (device_id) WHERE entries IS NOT NULL
),
subjects AS (
    SELECT dump_id, deadline_id, dumped_ms, dump_target_ms, dump_label
    FROM ids JOIN dumps USING (dump_id) LEFT JOIN held USING (dump_id, deadline_id)
)
SELECT dump_id, deadline_id,
    CASE WHEN dump_target_ms IS NULL THEN 'missing' WHEN NOT has_record THEN 'extra' ELSE 'differs' END AS finding,
    dump_target_ms, dump_label,
    CASE WHEN has_record THEN target_ms END AS log_target_ms, CASE WHEN has_record THEN label END AS log_label
FROM {with_record("subjects", "dumped_ms")}
WHERE dump_target_ms IS DISTINCT FROM log_target_ms OR dump_label IS DISTINCT FROM log_label"""

REPAIR_DEVICE_STORES = f"""
WITH {writes()}, {_DUMP_RECORD_CTES},
latest AS (FROM (FROM dumps QUALIFY {_IS_LATEST}) WHERE entries IS NOT NULL),
ids AS (
    SELECT device_id, dump_id, deadline_id FROM latest JOIN held USING (dump_id) ANTI JOIN roster USING (deadline_id)
    UNION
    SELECT device_id, dump_id, deadline_id FROM latest JOIN roster USING (device_id)
),
wanted AS (SELECT dump_id, deadline_id, target_ms, label FROM {with_record("ids", 10**18)} WHERE has_record),
edits AS (
    SELECT 'put' AS action, * FROM (FROM wanted EXCEPT FROM held)
    UNION ALL
    SELECT 'remove', dump_id, deadline_id, NULL, NULL FROM held ANTI JOIN wanted USING (dump_id, deadline_id)
)
SELECT device_id, dump_id, action, unnest(['target_millis_', 'label_']) || deadline_id AS entry_key,
    unnest([target_ms, NULL]) AS long_value, unnest([NULL, label]) AS text_value
FROM edits JOIN latest USING (dump_id)"""
