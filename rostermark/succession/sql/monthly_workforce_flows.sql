WITH records AS (
    SELECT employee_id, soc_code, region, extracted_at, line_id
    FROM {{ingest_roster_csv}} JOIN roster_lines USING (line_id)
    WHERE status = 'ok'
    UNION ALL SELECT employee_id, soc_code, region, NULL, NULL FROM employees
), exits AS (
    FROM leavers WHERE left_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY left_on, exit_id) = 1
), staff AS (
    SELECT n, employee_id, soc_code, region, reason
    FROM (SELECT n, DATE '2024-01-01' + to_months(n::INTEGER) AS instant FROM range(13) AS months (n))
    JOIN records ON extracted_at IS NULL OR extracted_at < instant
    LEFT JOIN exits USING (employee_id)
    WHERE left_on IS NULL OR instant <= left_on
    QUALIFY row_number() OVER (PARTITION BY n, employee_id ORDER BY extracted_at DESC NULLS LAST, line_id DESC) = 1
), sides AS (
    SELECT least(here.n, here.n + step) AS n, step = 1 AS opening, here.soc_code, here.region, here.reason,
           other.n IS NULL AS absent,
           NOT absent AND (other.soc_code IS DISTINCT FROM here.soc_code OR other.region IS DISTINCT FROM here.region)
               AS moved
    FROM staff AS here
    CROSS JOIN (VALUES (1), (-1)) AS steps (step)
    LEFT JOIN staff AS other ON other.employee_id = here.employee_id AND other.n = here.n + step
)
SELECT make_date(2024, n + 1, 1) AS month_start, soc_code, region,
       count(*) FILTER (opening) AS opening_staff,
       count(*) FILTER (NOT opening AND absent) AS joiner_count,
       count(*) FILTER (NOT opening AND moved) AS transfers_in,
       count(*) FILTER (opening AND moved) AS transfers_out,
       count(*) FILTER (opening AND absent) AS leaver_count,
       count(*) FILTER (opening AND absent AND reason = 'Resignation') AS resignations,
       count(*) FILTER (opening AND absent AND reason = 'Retirement') AS retirements,
       count(*) FILTER (NOT opening) AS closing_staff
FROM sides
WHERE n BETWEEN 0 AND 11
GROUP BY ALL
