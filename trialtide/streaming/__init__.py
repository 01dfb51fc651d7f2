"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available input and returns the updated table. Calling it again with the
same `out_dir` resumes from its checkpoint. Corrections can arrive months late, so no job sets a
watermark: late rows are never dropped, and results do not depend on arrival order or batching.
"""
