"""Star schema dimensions and facts, and the loads that build and refresh them."""
