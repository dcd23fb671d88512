"""The year-over-year report and the KPI cards, ledgers, matrices and summaries derived from it."""
