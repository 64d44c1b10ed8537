"""Declared schemas, table readers, CSV and JSON round trips, and keyed stores."""
