SELECT 'salary_gap_report' AS report_name, count(*) AS row_count,
       'soc_code,job_title,category,region,employee_count,avg_internal_salary,benchmark_median_salary,'
       || 'salary_difference,salary_gap_percentage' AS header
FROM {{salary_gap_report}}
UNION ALL
SELECT 'succession_risk_report', count(*),
       'soc_code,job_title,category,total_employees,retirement_risk_count_5yr,retirement_risk_pct,'
       || 'critical_no_successor_count,composite_succession_risk_score'
FROM {{succession_risk_report}}
UNION ALL
SELECT 'vacancy_demand_report', count(*),
       'soc_code,soc_title,category,region,active_postings_count,avg_market_min_salary,avg_market_max_salary'
FROM {{vacancy_demand_report}}
UNION ALL
SELECT 'skills_mismatch_report', count(*),
       'soc_code,job_title,total_staff,has_python,has_react,has_scada,has_nmc_pin,has_aws,has_autocad'
FROM {{skills_mismatch_report}}
UNION ALL
SELECT 'skills_gap_report', count(*),
       'employee_id,employee_name,job_title,department,required_skills_count,matched_skills_count,'
       || 'skills_match_pct,missing_skills'
FROM {{skills_gap_report}}
