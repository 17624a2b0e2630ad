"""Jobs composed from the operators: cleaning, modelling, loading, reports."""
