"""DataFrame operators: cleaning, profiling, word statistics, shares, rollups, shingling, MinHash and LSH."""
