"""Reading the request logs, reply log and extracts, and writing job output."""
