-- Roster rows with two 0/1 flags whose means are the risk ratios. Only staff of 50 or more have the second.
SELECT *, if(age >= 55, 1, 0) AS retiring,
       CASE WHEN age >= 50 THEN if(succession_readiness = 'No Successor', 1, 0) END AS uncovered
FROM employees
