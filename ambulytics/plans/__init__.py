"""Jobs and queries: star and normalized models, core tables, reports, dashboard data."""
