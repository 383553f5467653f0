"""Jobs that write tables: the four stages, the full refresh and the incremental loads."""
