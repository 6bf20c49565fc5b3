"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each job starts a query and returns it. With ``every=None`` the query processes all available data
and stops; with a trigger interval such as ``"1 minute"`` it keeps running. The checkpoint is stored
in the table directory, so restarting on the same directory resumes without data loss or duplicates.

No watermarks are used. Trips can arrive months late or be dated decades in the future, and either
would cause a watermark to drop valid rows.
"""
