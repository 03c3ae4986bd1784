"""Common table expressions shared by the DuckDB reference queries."""

FACTS = """facts AS (
    SELECT id AS event_id, event_type AS event_type_name, actor_login AS login, repo_name,
           created_at, date_trunc('hour', created_at) AS hour_bucket, created_at::DATE AS day,
           date_trunc('week', created_at)::DATE AS week_start,
           split_part(repo_name, '/', 1) AS org_name, try_cast(payload AS JSON) AS doc,
           json_extract_string(doc, '$.action') AS pr_action,
           CASE json_extract_string(doc, '$.pull_request.merged')
               WHEN 'true' THEN true WHEN 'false' THEN false END AS pr_merged
    FROM {events}
    WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
)"""

RAW_FACTS = FACTS.format(events="raw_events")

LABELLED_COLUMNS = "event_id, event_type_name, login, repo_name, hour_bucket, org_name, pr_action, pr_merged"

PARSED_MERGED = r"""CASE
    WHEN regexp_full_match(doc ->> '$.pull_request.merged', '\s*(t|tr|true?|y|yes?|on|1)\s*', 'i')
        THEN true
    WHEN regexp_full_match(doc ->> '$.pull_request.merged',
                           '\s*(f|fa|fal|false?|no?|off?|0)\s*', 'i') THEN false END"""

STAR_COLUMNS = LABELLED_COLUMNS.replace("pr_merged", f"{PARSED_MERGED} AS pr_merged")

NEW_EVENTS = """new_events AS (
    SELECT * EXCLUDE (stage_seq) FROM staged_events
    WHERE event_type IS NOT NULL AND id IS NOT NULL AND id NOT IN (SELECT id FROM raw_events)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY stage_seq) = 1
), all_events AS (SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM new_events)"""

PULL_REQUEST_EVENTS = """pull_request_events AS (
    SELECT *, try_cast(json_extract_string(doc, '$.number') AS BIGINT) AS pr_number FROM facts
    WHERE event_type_name = 'PullRequestEvent'
      AND json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')
)"""

CONTRIBUTIONS = """contributions AS (
    SELECT repo_name, login, count(*) AS events FROM facts
    WHERE event_type_name IN ('PushEvent', 'PullRequestEvent') AND NOT ends_with(login, '[bot]')
    GROUP BY ALL
)"""

TIER = """CASE WHEN count(DISTINCT event_type_name) >= 5 THEN 'power user'
    WHEN count(DISTINCT event_type_name) >= 2 THEN 'multi-type' ELSE 'single-type' END"""

MERGE_RATES = """merge_rates AS (
    SELECT org_name, total_closed,
           ((20000 * merges + total_closed) // nullif(2 * total_closed, 0)) / 100 AS merge_rate_pct
    FROM (
        SELECT org_name, count(CASE WHEN pr_action = 'closed' THEN 1 END) AS total_closed,
               count(CASE WHEN pr_action = 'closed' AND pr_merged THEN 1 END) AS merges
        FROM facts WHERE event_type_name = 'PullRequestEvent' GROUP BY ALL
    )
)"""

# Reverse the key and value lists so that a duplicate JSON key resolves to its last occurrence.
CLASSIFIED_LINES = r"""documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc,
           list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS items
    FROM event_lines
), fields AS (
    SELECT *, items[list_position(names, 'id')] AS id_json,
           items[list_position(names, 'type')] AS type_json,
           items[list_position(names, 'actor')] AS actor,
           items[list_position(names, 'repo')] AS repo,
           items[list_position(names, 'payload')] AS payload_json,
           json_extract_string(items[list_position(names, 'created_at')], '$') AS time_text
    FROM documents
), classified AS (
    SELECT line_id, source_file, line_text, json_extract_string(id_json, '$') AS id,
           CASE WHEN json_type(actor, '$.id') IN ('BIGINT', 'UBIGINT')
               THEN json_extract_string(actor, '$.id')::BIGINT END AS actor_id,
           json_extract_string(actor, '$.login') AS login,
           try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS created_at,
           CASE
               WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN coalesce(json_type(id_json), '')
                   NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_id'
               WHEN coalesce(json_type(type_json), '')
                   NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_type'
               WHEN 'actor' IN names AND json_type(actor) IS DISTINCT FROM 'OBJECT' THEN 'bad_actor'
               WHEN 'repo' IN names AND json_type(repo) IS DISTINCT FROM 'OBJECT' THEN 'bad_repo'
               WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'bad_time'
               WHEN contains(concat(id, json_extract_string(type_json, '$'), login,
                                    json_extract_string(repo, '$.name')), chr(0))
                   OR regexp_matches(regexp_replace(payload_json, '\\[\\"]', '', 'g'),
                                     '\\u0000[^"]*":') THEN 'nul_character'
           END AS reason
    FROM fields
)"""
