"""DataFrame-to-DataFrame operators: ratings, text statistics, sampling, silhouettes, k-means."""
