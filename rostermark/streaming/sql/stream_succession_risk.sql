SELECT soc_code, job_title, count(*) AS total_employees, count(*) FILTER (age >= 55) AS age_55_plus_count,
       count(*) FILTER (age >= 50 AND succession_readiness = 'No Successor') AS critical_no_successor_count,
       round(500 * (age_55_plus_count + critical_no_successor_count) / total_employees) / 10 AS risk_score
FROM {{merge_roster_extracts}}
GROUP BY soc_code, job_title
