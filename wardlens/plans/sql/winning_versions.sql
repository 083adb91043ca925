-- The winning version of each lab id, 'before' the feed is merged and 'after'.
SELECT *
FROM (SELECT *, unnest(if(feed_id IS NULL, ['before', 'after'], ['after'])) AS moment FROM lab_versions)
WHERE labevent_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY moment, labevent_id
    ORDER BY
        storetime DESC NULLS LAST, arrived_at DESC NULLS LAST, feed_id DESC NULLS LAST,
        subject_id DESC, hadm_id DESC, specimen_id DESC NULLS LAST, itemid DESC, charttime DESC,
        value DESC NULLS LAST, valuenum DESC, valueuom DESC NULLS LAST, ref_range_lower DESC NULLS LAST,
        ref_range_upper DESC NULLS LAST, flag DESC NULLS LAST, priority DESC NULLS LAST,
        comments DESC NULLS LAST, order_provider_id DESC NULLS LAST
)
