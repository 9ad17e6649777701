"""DataFrame-to-DataFrame operators: cleaning, validation, aggregation, statistics, features and models."""
