"""Readers for snapshots, releases, observation logs and archives."""
