-- The 5,000 lowest patient ids, each with the smallest trial cohort that holds it.
SELECT
    subject_id,
    pool_rank,
    list_min(list_filter([100, 500, 1000, 5000], lambda size: size >= pool_rank)) AS cohort_size
FROM (SELECT DISTINCT subject_id, dense_rank() OVER (ORDER BY subject_id)::INT AS pool_rank FROM icu_cohort)
WHERE pool_rank <= 5000
