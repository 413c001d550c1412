"""Structured Streaming jobs on the desk feed.

The feed is ``desk_requests.parquet``: a single file, or a folder that receives new files.
Every job commits each micro-batch to a store atomically with its batch id, so it can be
stopped at any time and resumed with the same output folder. Late rows are never dropped.
"""
