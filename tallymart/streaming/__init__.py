"""Structured Streaming versions of the load jobs, for feeds that arrive continuously.

Each job stores its tables and checkpoint in one `target` directory and resumes from that checkpoint on restart.
No job uses a watermark, because late-arriving rows must always be included.
"""
