"""Default reference time for jobs.

Jobs only read the wall clock to measure their own duration. The current time is otherwise passed as an
argument, so reruns and backfills are deterministic. The CLI passes the actual time; these defaults apply to
Python callers that omit it.
All timestamps in the library are timezone-naive and interpreted as UTC.
"""

from datetime import datetime, timedelta

AS_OF = datetime(2025, 7, 1)
LAST_FULL_DAY = AS_OF.date() - timedelta(days=1)
