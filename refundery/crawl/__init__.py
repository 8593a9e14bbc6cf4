"""Crawler operations: call scheduling, call outcome reporting and service health monitoring."""
