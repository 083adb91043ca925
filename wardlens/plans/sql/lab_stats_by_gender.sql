-- Number and mean score of the cohort's labs by gender.
SELECT gender, count(*) AS total_labs, avg(sofa_score) AS average_sofa FROM cohort_labs GROUP BY ALL
