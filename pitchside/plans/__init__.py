"""Whole standings jobs: one date, every season, many dates, timelines and reports."""
