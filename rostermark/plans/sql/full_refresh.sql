SELECT 'stg_' || table_name AS output_name, 'staging' AS stage, row_count
FROM {{table_counts}}
WHERE table_name IN ('employees', 'job_postings', 'salary_benchmarks', 'vacancy_benchmarks', 'labour_supply')
UNION ALL SELECT 'stg_extracted_skills', 'staging', count(*) FROM job_descriptions
UNION ALL SELECT 'salary_gap_view', 'view', count(*) FROM {{salary_gap_view}}
UNION ALL SELECT 'succession_risk_view', 'view', count(*) FROM {{succession_risk_view}}
UNION ALL SELECT table_name, 'star', row_count FROM {{export_star_schema}}
UNION ALL SELECT report_name, 'report', row_count FROM {{export_reports}}
