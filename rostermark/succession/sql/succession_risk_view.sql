-- In tenths, the score is 0.4 * tenths + 400 * uncovered / staff + pressure / 75.
WITH roles AS (
    SELECT *, round(1000 * retiring / staff) AS tenths, if(vacancies_2024 > 15000, 15000, vacancies_2024) AS pressure
    FROM {{role_counts}}
    LEFT JOIN (SELECT * FROM vacancy_benchmarks WHERE region = 'United Kingdom') USING (soc_code)
)
SELECT soc_code, job_title, staff AS total_employees, retiring AS age_55_plus_count,
       tenths / 10 AS pct_retirement_risk_5yr, uncovered AS critical_no_successor_count,
       vacancies_2024 AS national_vacancies_2024, (100 * growth_rate)::DOUBLE AS vacancy_growth_pct,
       round(((30 * tenths + pressure) * staff + 30000 * uncovered) / (75 * staff)) / 10 AS composite_risk_score
FROM roles
