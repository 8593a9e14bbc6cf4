"""Streaming jobs that update tables incrementally as files arrive.

Responses can arrive days late or be redelivered at any time, and neither may affect the results. A
watermark would drop such rows, and without one, operator state on the executors would grow without
bound. Each micro-batch is therefore merged into persisted tables, which always hold the current result.
"""
