-- The labs of both layouts, matched by column name.
SELECT *, 'current' AS source_layout FROM labevents
UNION ALL BY NAME
SELECT *, 'old' AS source_layout FROM labevents_old
