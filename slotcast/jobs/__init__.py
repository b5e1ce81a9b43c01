"""Scheduled jobs: refresh, train, score and publish."""
