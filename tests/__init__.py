"""Tests of the cadenza jobs."""
