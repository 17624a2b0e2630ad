"""DataFrame -> DataFrame operators: cleaning, enrichment, ordering, modelling,
loading, quality profiles and reports."""
