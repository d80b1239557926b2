"""Query tests on small synthetic inputs, with expected results hand-computed from the rules."""
