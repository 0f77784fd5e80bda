SELECT row_number() OVER (ORDER BY composite_risk_score DESC NULLS LAST, soc_code NULLS LAST,
                                   job_title NULLS LAST)::INTEGER AS rank,
       soc_code, job_title, total_employees, pct_retirement_risk_5yr, critical_no_successor_count,
       composite_risk_score
FROM {{succession_risk_view}}
QUALIFY rank <= 5
