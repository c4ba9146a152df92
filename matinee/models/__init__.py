"""Training, evaluation and persistence of recommender models whose parameters are stored as DataFrames."""
