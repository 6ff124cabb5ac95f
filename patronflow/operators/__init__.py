"""DataFrame-to-DataFrame building blocks: staging, calendars, monthly aggregates, versions, checks."""
