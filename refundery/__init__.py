"""Refundery: a Spark data pipeline for tax refund and offset claims.

Responses from a remote claims service are ingested, processed through bronze, silver and gold layers,
published to a serving table, and analysed. See the README for the package layout.
"""

__version__ = "0.1.0"
