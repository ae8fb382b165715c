-- Normalised event table, computed straight from the log_batches table in DuckDB's dialect.
-- It states independently what normalize_events returns, for tests and cross-checks; every
-- analytical query's reference SQL reads it as the CTE named events.
elems AS (
    SELECT row_number() OVER () AS eid,
           logStream AS record_logStream, year AS record_year, month AS record_month, day AS record_day,
           e.id AS id, e."timestamp" AS ts_text, e.message AS message
    FROM (SELECT logStream, year, month, day, unnest(logEvents) AS e FROM log_batches)
),
classified AS (
    SELECT *,
           CASE WHEN message IS NOT NULL AND json_valid(message)
                THEN json_type(message) = 'OBJECT' ELSE false END AS is_object
    FROM elems
),
top_members AS (
    SELECT c.eid, j.key, j.value, j.type,
           row_number() OVER (PARTITION BY c.eid, j.key ORDER BY j.id DESC) AS rn
    FROM classified c, json_each(c.message) j
    WHERE c.is_object
),
bodies AS (
    SELECT eid,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' WHEN type = 'NULL' THEN NULL
                ELSE value::VARCHAR END AS body
    FROM top_members WHERE rn = 1 AND key = 'body'
),
entries AS (
    SELECT t.eid, t.key AS member, j.key, j.value, j.type, j.id AS pos
    FROM top_members t, json_each(t.value) j
    WHERE t.rn = 1 AND t.key IN ('attributes', 'resource') AND t.type = 'OBJECT'
),
last_entries AS (
    SELECT eid, member, key, value, type,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' WHEN type = 'NULL' THEN NULL
                ELSE value::VARCHAR END AS text,
           min(pos) OVER (PARTITION BY eid, member, key) AS first_pos,
           row_number() OVER (PARTITION BY eid, member, key ORDER BY pos DESC) AS rn
    FROM entries
),
typed_entries AS (
    SELECT *,
           CASE
               WHEN type = 'VARCHAR' THEN
                   CASE WHEN regexp_full_match(text, '\s*[+-]?[0-9]+\s*')
                        THEN TRY_CAST(regexp_extract(text, '[+-]?[0-9]+') AS BIGINT) END
               WHEN type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value::VARCHAR AS BIGINT)
               WHEN type = 'DOUBLE' THEN
                   CASE WHEN isfinite(TRY_CAST(value::VARCHAR AS DOUBLE)) AND abs(TRY_CAST(value::VARCHAR AS DOUBLE)) < 9.2e18
                        THEN TRY_CAST(trunc(TRY_CAST(value::VARCHAR AS DOUBLE)) AS BIGINT) END
               WHEN type = 'BOOLEAN' THEN CASE WHEN TRY_CAST(value::VARCHAR AS BOOLEAN) THEN 1 ELSE 0 END
           END AS as_long,
           CASE
               WHEN type = 'VARCHAR' THEN
                   CASE WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        THEN TRY_CAST(trim(text, E' \t\n\r\f\x0B') AS DOUBLE) END
               WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(value::VARCHAR AS DOUBLE)
           END AS as_double_raw,
           (type = 'NULL')
               OR (type = 'VARCHAR' AND text = '')
               OR (type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(value::VARCHAR AS DOUBLE) = 0)
               OR (type = 'BOOLEAN' AND NOT TRY_CAST(value::VARCHAR AS BOOLEAN)) AS is_unset
    FROM last_entries WHERE rn = 1
),
maps AS (
    SELECT eid,
           map_from_entries(list({'key': key, 'value': text} ORDER BY first_pos)
                            FILTER (WHERE member = 'attributes')) AS raw_attributes,
           map_from_entries(list({'key': key, 'value': text} ORDER BY first_pos)
                            FILTER (WHERE member = 'resource')) AS raw_resource,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'prompt_length') AS pl_primary,
           bool_or(is_unset) FILTER (WHERE member = 'attributes' AND key = 'prompt_length') AS pl_unset,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'prompt.length') AS pl_fallback,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'input_tokens') AS input_tokens,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'output_tokens') AS output_tokens,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'cache_creation_tokens') AS cache_creation_tokens,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'cache_read_tokens') AS cache_read_tokens,
           max(as_long) FILTER (WHERE member = 'attributes' AND key = 'duration_ms') AS duration_ms,
           max(CASE WHEN isfinite(as_double_raw) THEN as_double_raw END)
               FILTER (WHERE member = 'attributes' AND key = 'cost_usd') AS cost_usd
    FROM typed_entries
    GROUP BY eid
),
events AS (
    SELECT c.id,
           CASE WHEN regexp_full_match(c.ts_text, '-?[0-9]+')
                     AND abs(TRY_CAST(c.ts_text AS HUGEINT)) <= 9223372036854
                THEN make_timestamp(TRY_CAST(c.ts_text AS BIGINT) * 1000) END AS ts,
           CAST(ts AS DATE) AS event_date,
           CASE WHEN c.message IS NULL THEN '{}'
                WHEN c.is_object THEN coalesce(b.body, '{}')
                ELSE c.message END AS body,
           m.raw_attributes['event.name'] AS event_name,
           m.raw_attributes['user.email'] AS user_email,
           m.raw_attributes['organization.id'] AS organization_id,
           m.raw_attributes['session.id'] AS session_id,
           m.raw_attributes['terminal.type'] AS terminal_type,
           m.raw_attributes['user.account_uuid'] AS user_account_uuid,
           m.raw_attributes['prompt'] AS prompt,
           m.raw_attributes['model'] AS model,
           m.raw_attributes['decision'] AS decision,
           m.raw_attributes['tool_name'] AS tool_name,
           CASE WHEN coalesce(m.pl_unset, true) THEN m.pl_fallback ELSE m.pl_primary END AS prompt_length,
           m.input_tokens, m.output_tokens, m.cache_creation_tokens, m.cache_read_tokens, m.duration_ms,
           m.cost_usd,
           m.raw_resource['host.name'] AS resource_host_name,
           m.raw_resource['os.type'] AS resource_os_type,
           m.raw_resource['service.version'] AS service_version,
           m.raw_resource['user.practice'] AS user_practice,
           coalesce(m.raw_attributes, MAP {}::MAP(VARCHAR, VARCHAR)) AS raw_attributes,
           coalesce(m.raw_resource, MAP {}::MAP(VARCHAR, VARCHAR)) AS raw_resource,
           c.record_logStream, c.record_year, c.record_month, c.record_day,
           coalesce(m.input_tokens, 0) + coalesce(m.output_tokens, 0) AS total_tokens
    FROM classified c
    LEFT JOIN bodies b ON b.eid = c.eid
    LEFT JOIN maps m ON m.eid = c.eid
)
