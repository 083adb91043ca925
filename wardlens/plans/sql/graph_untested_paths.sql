-- Every path from a patient to an infection through a stay that has no lab.
SELECT * FROM graph_patients_stays JOIN graph_infections USING (stay_id) ANTI JOIN graph_labs USING (stay_id)
