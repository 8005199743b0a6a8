"""General-purpose DataFrame operators. None of them collects an unbounded group into a single task."""
