"""Reading, writing and maintaining the log table and its raw landing files."""
