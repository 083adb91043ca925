-- The scored lab items, their component, and the four limits of its scale.
SELECT unnest(items) AS itemid, sofa_component, limits::DOUBLE[] AS limits, high_is_bad
FROM (VALUES
    ('renal_creatinine', [50912, 52546], [1.2, 2.0, 3.5, 5.0], true),
    ('liver_bilirubin', [50885, 53089], [1.2, 2.0, 6.0, 12.0], true),
    ('coag_platelets', [51265, 53189], [150, 100, 50, 20], false),
    ('resp_pao2', [50821, 52042], [400, 300, 200, 100], false)
) AS scale(sofa_component, items, limits, high_is_bad)
