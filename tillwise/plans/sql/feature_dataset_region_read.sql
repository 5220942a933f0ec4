SELECT *, 'North' AS region FROM ({{region_drill_down}})
