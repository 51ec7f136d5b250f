"""DataFrame -> DataFrame operators of the scoring analysis."""
