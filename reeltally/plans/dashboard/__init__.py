"""Datasets for the dashboard's four charts: channel lines, channel bubbles, video bubbles and word clouds."""
