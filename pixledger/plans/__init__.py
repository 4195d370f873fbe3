"""Jobs that write data: build, promote, annotate and announce. Each is safe to rerun after any interruption."""
