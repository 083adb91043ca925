-- Each stay counted on every date from its arrival to its departure.
WITH presence AS (
    SELECT *, unnest(generate_series(intime::DATE, outtime::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM sepsis_analytics
    WHERE intime <= outtime
)
SELECT
    first_careunit, census_date, count(*) AS stays,
    count(*) FILTER (sepsis_candidate_flag = 1) AS candidates,
    count(*) FILTER (sepsis_candidate_flag = 1 AND intime::DATE = census_date) AS new_candidates
FROM presence
GROUP BY ALL
