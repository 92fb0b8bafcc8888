"""Datasets for the dashboard pages, computed for all teams, players or selections at once."""
