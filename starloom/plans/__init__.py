"""Table-building and reporting plans: DataFrame in, DataFrame out."""
