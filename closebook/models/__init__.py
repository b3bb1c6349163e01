"""Statistical models for planning and account mapping."""
