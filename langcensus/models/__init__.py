"""Models that impute missing catalogue values, with evaluation on held-out entries."""
