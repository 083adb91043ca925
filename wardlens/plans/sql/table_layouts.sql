-- Each raw table's columns in load order, with their type or, for text, their length limit.
SELECT
    tbl,
    list_transform(columns, lambda entry: split_part(entry, ':', 1)) AS names,
    list_transform(columns, lambda entry: split_part(entry, ':', 2)) AS kinds
FROM (VALUES
    ('PATIENTS', ['subject_id:bigint', 'gender:1', 'anchor_age:bigint', 'anchor_year:bigint',
        'anchor_year_group:20', 'dod:date']),
    ('ADMISSIONS', ['subject_id:bigint', 'hadm_id:bigint', 'admittime:timestamp', 'dischtime:timestamp',
        'deathtime:timestamp', 'admission_type:100', 'admit_provider_id:20', 'admission_location:100',
        'discharge_location:100', 'insurance:30', 'language:50', 'marital_status:30', 'race:100',
        'edregtime:timestamp', 'edouttime:timestamp', 'hospital_expire_flag:bigint']),
    ('DIAGNOSES_ICD', ['subject_id:bigint', 'hadm_id:bigint', 'seq_num:bigint', 'icd_code:10',
        'icd_version:bigint']),
    ('D_ICD_DIAGNOSES', ['icd_code:10', 'icd_version:bigint', 'long_title:300']),
    ('LABEVENTS', ['labevent_id:bigint', 'subject_id:bigint', 'hadm_id:bigint', 'specimen_id:bigint',
        'itemid:bigint', 'charttime:timestamp', 'storetime:timestamp', 'value:200', 'valuenum:double',
        'valueuom:50', 'ref_range_lower:double', 'ref_range_upper:double', 'flag:10', 'priority:10',
        'comments:600', 'order_provider_id:50']),
    ('D_LABITEMS', ['itemid:bigint', 'label:100', 'fluid:50', 'category:50']),
    ('ICUSTAYS', ['subject_id:bigint', 'hadm_id:bigint', 'stay_id:bigint', 'first_careunit:50',
        'last_careunit:50', 'intime:timestamp', 'outtime:timestamp', 'los:double']),
    ('D_ITEMS', ['itemid:bigint', 'label:200', 'abbreviation:100', 'linksto:50', 'category:50', 'unitname:50',
        'param_type:30', 'lownormalvalue:double', 'highnormalvalue:double'])
) AS layout(tbl, columns)
