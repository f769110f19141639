"""Structured Streaming jobs that update tables incrementally as files arrive.

Sales can arrive months late and must still be counted, so no job sets a watermark. Each micro-batch uses its
batch ID as the table version and reads only earlier versions, so replaying a batch after a failure is
idempotent. Restart a job with the same ``output_dir`` to resume it.
"""
