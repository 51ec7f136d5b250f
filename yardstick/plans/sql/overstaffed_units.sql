SELECT agency_code, unit_code, unit_name, planned, actual, actual - planned AS excess,
       actual / nullif(planned, 0) AS ratio
FROM unit_staffing WHERE actual > planned
