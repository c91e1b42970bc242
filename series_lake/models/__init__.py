"""Statistical models, fitted per series or across all series."""
