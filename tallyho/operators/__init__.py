"""DataFrame-to-DataFrame building blocks, one module per business domain."""
