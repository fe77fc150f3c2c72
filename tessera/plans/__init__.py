"""The jobs: each report or load as a DataFrame function plus ``run_<name>(spark, data_dir)``."""
