WITH cut AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){13}') AS well_formed,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS texts
    FROM roster_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'employee_id,')
), nulled AS (
    SELECT *, [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN t END FOR t IN texts] AS f
    FROM cut
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,9}')
                     OR NOT regexp_full_match(f[6], '-?[0-9]{1,9}')
                     OR NOT regexp_full_match(f[10], '[0-9]{1,3}(\.[0-9])?')
                     OR NOT regexp_full_match(f[11], '-?[0-9]{1,9}') THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM nulled
)
SELECT line_id, status, v[1] AS employee_id, v[2] AS name, v[3]::INTEGER AS age, v[4] AS department,
       v[5] AS job_title, v[6]::BIGINT AS salary, v[7] AS region, v[8] AS soc_code, v[9] AS skills,
       v[10]::DECIMAL(4, 1) AS tenure_years, v[11]::INTEGER AS performance_rating,
       v[12] AS retirement_risk, v[13] AS succession_readiness
FROM judged
