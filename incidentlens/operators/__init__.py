"""DataFrame -> DataFrame transformations: merge, cleaning, spatial join, aggregations."""
