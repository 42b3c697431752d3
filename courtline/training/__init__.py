"""Training pipelines that fit models on the input tables and save them to the warehouse."""
