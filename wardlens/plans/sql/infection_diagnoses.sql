-- Lines whose title holds an infection keyword, ignoring the case of A-Z only.
SELECT * EXCLUDE (seq_num)
FROM diagnoses_clean
WHERE regexp_matches(
    translate(diagnosis_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'sepsis|infection|pneumonia|bacter|urosepsis'
)
