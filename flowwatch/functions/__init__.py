"""Column expressions: cell parsing, time slots, calendar and weather labels."""
