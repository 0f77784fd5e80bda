WITH findings AS (
    SELECT category, 'worst_pay_gap' AS finding, soc_code, job_title, region, employee_count AS base,
           salary_gap_percentage AS value
    FROM {{salary_gap_report}}
    UNION ALL
    SELECT category, 'highest_succession_risk', soc_code, job_title, NULL, total_employees,
           composite_succession_risk_score
    FROM {{succession_risk_report}}
    UNION ALL
    SELECT category, 'most_postings', soc_code, soc_title, region, active_postings_count, active_postings_count
    FROM {{vacancy_demand_report}}
)
SELECT *
FROM findings
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, finding
                           ORDER BY if(finding = 'worst_pay_gap', value, -value), soc_code, job_title, region) = 1
