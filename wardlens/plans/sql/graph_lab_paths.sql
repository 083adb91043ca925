-- Every path from a patient through a stay to a lab.
SELECT * FROM graph_patients_stays JOIN graph_labs USING (stay_id)
