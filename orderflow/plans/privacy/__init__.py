"""Jobs that prepare data for sharing: masking, sampling, subsetting and erasure."""
