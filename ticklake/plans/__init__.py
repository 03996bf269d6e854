"""Named queries. Each takes a session and a data directory (an export or a lake) and returns a DataFrame.

Reports are read-only. Replays run a job or stream on the directory's tables in a scratch lake under the
session's checkpoint directory and return its output, which provides a dry run of a load without
modifying the data directory.
"""
