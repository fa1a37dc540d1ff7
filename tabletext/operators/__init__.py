"""DataFrame-to-DataFrame operators: cleaning, quantiles, frequencies,
reports, word statistics, profiles and arrival checks."""
