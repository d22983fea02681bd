"""Column expressions used across the jobs."""

from beatwise.functions.numeric import exact_percent, exact_percent_decimal, rounded_tenths

__all__ = ["exact_percent", "exact_percent_decimal", "rounded_tenths"]
