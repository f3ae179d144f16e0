"""DataFrame-to-DataFrame operators: merges, summaries, trends and reports."""
