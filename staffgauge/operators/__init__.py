"""DataFrame operators of the staffing analysis, one module per stage group."""
