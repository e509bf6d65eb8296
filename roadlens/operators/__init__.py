"""DataFrame operators: cleaning, normalization, validation, reports, maps."""
