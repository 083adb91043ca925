-- The newest version of each lab once the feed is merged.
SELECT * EXCLUDE (feed_id, arrived_at, sofa_score, moment) FROM winning_versions WHERE moment = 'after'
