"""Query plans: cleaning, the activity table and the reports built on it."""
