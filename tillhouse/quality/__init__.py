"""Data tests, reconciliation and profiling.

Each `check_*` function returns the violations, so an empty result is a pass. Row count comparisons instead return
every group with its difference. `suite.run_checks` evaluates any number of checks and reports their results.
"""
