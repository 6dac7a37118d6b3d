-- Every sale with the cut-off and the number of days that it lies before it.
SELECT *, {{common_cutoff}} AS cutoff_dt, {{common_cutoff}} - fisc_dt AS age FROM pos
