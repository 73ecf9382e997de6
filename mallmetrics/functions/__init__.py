"""Column-level building blocks: R / T-SQL compatible null semantics and calendar rules."""
