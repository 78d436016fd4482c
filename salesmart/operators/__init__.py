"""DataFrame-to-DataFrame operators: cleaning, slicing, marts, metrics, RFM, monitoring."""
