"""Monthly risk indicators per district: import, views and risk scores."""
