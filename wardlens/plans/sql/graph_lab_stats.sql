-- Number and mean score of the paths to a lab, by gender.
SELECT gender, count(*) AS total_labs, avg(sofa_score) AS average_sofa FROM graph_lab_paths GROUP BY ALL
