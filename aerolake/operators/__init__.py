"""DataFrame-to-DataFrame building blocks; none of them collects rows to the driver."""
