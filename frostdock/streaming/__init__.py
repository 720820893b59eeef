"""Structured Streaming jobs that incrementally update tables as files arrive.

Source rows can arrive weeks late and must not be dropped, so no job uses a watermark. Where this
would cause unbounded streaming state, the job persists the rows to a table instead, and reads only
the daily partitions relevant to each micro-batch.
"""
