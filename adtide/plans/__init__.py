"""Jobs that keep state between runs: snapshot loads, incremental merges, backfills, publishing."""
