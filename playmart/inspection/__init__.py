"""Read-only diagnostic jobs that each show one step of the refresh over the full input.

Use them to trace an unexpected value back to the rule or source data that produced it.
"""
