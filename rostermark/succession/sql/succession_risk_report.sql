SELECT soc_code, job_title, category, staff AS total_employees, retiring AS retirement_risk_count_5yr,
       round(1000 * retiring / staff) / 10 AS retirement_risk_pct,
       uncovered AS critical_no_successor_count,
       round(500 * (retiring + uncovered) / staff) / 10 AS composite_succession_risk_score
FROM {{role_counts}} JOIN {{build_soc_taxonomy}} USING (soc_code)
