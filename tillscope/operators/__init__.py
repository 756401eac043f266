"""DataFrame-to-DataFrame algorithms, independent of stores and runs."""
