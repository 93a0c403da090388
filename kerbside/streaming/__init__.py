"""Structured Streaming jobs that keep stored tables current.

Rows arrive up to a year late and none may be dropped, so no watermark could ever release state. The jobs therefore
keep their state in tables instead of in the executors' state stores, and merge each batch into them.
"""
