"""Data quality reports for each pipeline stage, from the API to gold."""
