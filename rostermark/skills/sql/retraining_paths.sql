WITH RECURSIVE core AS (
    SELECT soc_code, skill, count(*) OVER (PARTITION BY soc_code) AS core_size
    FROM {{skill_profiles}} WHERE 5 * adverts >= all_adverts
), steps AS MATERIALIZED (
    SELECT a.soc_code AS origin, b.soc_code AS destination
    FROM core a JOIN core b USING (skill)
    WHERE a.soc_code <> b.soc_code
    GROUP BY a.soc_code, b.soc_code, b.core_size
    HAVING 2 * count(*) >= b.core_size
), walks (from_soc_code, to_soc_code, moves) AS (
    SELECT origin, destination, 1 FROM steps
    UNION
    SELECT from_soc_code, destination, moves + 1 FROM walks JOIN steps ON origin = to_soc_code
    WHERE destination <> from_soc_code AND moves < (SELECT count(*) FROM occupations)
)
SELECT from_soc_code, to_soc_code, min(moves) AS moves FROM walks GROUP BY ALL
