"""Building blocks, alert rules, the feed and reports: pure DataFrame functions."""
