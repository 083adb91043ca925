-- The number of untested paths.
SELECT count(*) AS missing_labs FROM graph_untested_paths
