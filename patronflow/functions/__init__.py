"""Column expressions shared by the jobs: calendar, exact rates, keys and classifiers."""
