"""DataFrame-to-DataFrame transformations. Operators never write output tables."""
