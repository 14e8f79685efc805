"""Analytics over the full sales history: trends, product mix, prices and approximate aggregates."""
