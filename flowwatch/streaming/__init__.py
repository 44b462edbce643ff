"""Incremental intake of landed count rows: batch merges and a streaming job."""
