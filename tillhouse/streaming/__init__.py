"""Structured Streaming jobs.

Sales and quotes can arrive arbitrarily late, so no watermark could safely evict state. Each job
therefore keeps its state in its output table, partitioned by month where possible, rather than in
executor memory. Tables record the last committed batch ID, so replaying a batch after a restart
is idempotent.
"""
