"""Scans of the landed exports, cleaning to long hourly tables, and stores."""
