-- Every rule tried on every admission.
WITH rules AS (
    SELECT min_score::INT AS min_score, needs_infection
    FROM range(1, 5) AS scores(min_score), (VALUES (false), (true)) AS needs(needs_infection)
), known AS (
    SELECT subject_id, hadm_id, max(deathtime) AS deathtime,
        (subject_id, hadm_id) IN (SELECT (subject_id, hadm_id) FROM infection_diagnoses) AS infected
    FROM admissions_clean
    GROUP BY subject_id, hadm_id
), tried AS (
    SELECT min_score, needs_infection, subject_id, hadm_id, deathtime, count(raised) AS raised, min(raised) AS earliest
    FROM (
        SELECT *, if(
            sofa_score >= min_score AND (infected OR NOT needs_infection) AND coalesce(charttime <= deathtime, true),
            charttime, NULL
        ) AS raised
        FROM rules LEFT JOIN (known LEFT JOIN score_labs USING (subject_id, hadm_id)) ON true
    )
    GROUP BY min_score, needs_infection, subject_id, hadm_id, deathtime
)
SELECT
    min_score, needs_infection,
    sum(raised)::BIGINT AS alerts,
    count(*) FILTER (raised > 0) AS alerted_admissions,
    count(deathtime) FILTER (raised > 0) AS deaths_warned,
    count(deathtime) FILTER (raised = 0) AS deaths_missed,
    median((epoch_us(deathtime) - epoch_us(earliest)) / 3600e6) AS median_lead_hours
FROM tried
GROUP BY ALL
