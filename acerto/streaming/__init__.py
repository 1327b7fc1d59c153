"""Streaming jobs that update tables incrementally as rows and files arrive.

Each `start_*` function takes streaming DataFrames from any source and a dedicated directory for its
checkpoint and tables. When restarted with the same directory, a job resumes from its checkpoint.
Functions that take a data directory replay its tables through the same streams.

No watermarks are used, because rows can arrive months late and must still be processed.
"""
