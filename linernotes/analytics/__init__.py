"""Analytics for genres, releases, tracks and the band collaboration graph."""
