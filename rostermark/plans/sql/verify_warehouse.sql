WITH gaps AS {{salary_gap_view}},
hard (check_name, subject, observed) AS (
    SELECT 'table_rows', table_name, row_count FROM {{table_counts}}
    WHERE table_name IN ('employees', 'salary_benchmarks', 'vacancy_benchmarks', 'labour_supply')
    UNION ALL SELECT 'category_groups', category, count(*) FROM gaps GROUP BY category
    UNION ALL SELECT 'top_risk_staff', rank::VARCHAR, total_employees FROM {{top_succession_risk_roles}}
    UNION ALL SELECT 'top_skill_count', rank::VARCHAR, skills_count FROM {{top_skill_rich_roles}}
)
SELECT check_name, subject, 'hard' AS severity, observed::DOUBLE AS observed, observed > 0 AS passed FROM hard
UNION ALL
SELECT 'developer_gap', soc_code, 'soft', salary_gap_percentage,
       coalesce(round(10 * salary_gap_percentage) BETWEEN -272 AND -254, false)
FROM gaps WHERE job_title = 'Software Developer' AND region = 'London'
UNION ALL
SELECT 'battery_no_successor', soc_code, 'soft', critical_no_successor_count, critical_no_successor_count >= 5
FROM {{succession_risk_view}} WHERE job_title = 'Battery Design Engineer'
