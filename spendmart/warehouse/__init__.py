"""Star schema table definitions and the loads that populate and refresh them."""
