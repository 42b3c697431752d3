"""Model training, ensembling, persistence and scoring. Training data stays on the executors."""
