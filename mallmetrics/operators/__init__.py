"""DataFrame operators shared by the KPI jobs."""
