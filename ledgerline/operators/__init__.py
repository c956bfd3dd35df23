"""DataFrame-to-DataFrame operators: cleaning, profiling, joins, reports, trend and segmentation."""
