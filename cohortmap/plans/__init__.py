"""Stage functions of the population report, each DataFrame(s) -> DataFrame."""
