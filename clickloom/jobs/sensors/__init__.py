"""Temperature sensor jobs: alerts, statistics, and export of readings to external systems."""
