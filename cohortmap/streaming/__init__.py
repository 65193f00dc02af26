"""Jobs that keep tables current while source rows arrive as streams or batches."""
