WITH winners AS (
    SELECT parsed.* EXCLUDE (line_id, status), line_id AS source_line_id
    FROM {{ingest_roster_csv}} AS parsed JOIN roster_lines USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC, line_id DESC) = 1
), different AS (
    SELECT * EXCLUDE (source_line_id) FROM winners EXCEPT SELECT * FROM employees
)
SELECT *, CASE WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'inserted'
               WHEN employee_id IN (SELECT employee_id FROM different) THEN 'updated'
               ELSE 'unchanged' END AS change_kind
FROM winners
UNION ALL
SELECT DISTINCT *, NULL::BIGINT, 'unchanged' FROM employees ANTI JOIN winners USING (employee_id)
