"""DataFrame-to-DataFrame building blocks: cleaning, keys, constraints and matching."""
