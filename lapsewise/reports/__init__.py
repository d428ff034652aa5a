"""Data quality reports for the exports, and comparisons of churned and retained members."""
