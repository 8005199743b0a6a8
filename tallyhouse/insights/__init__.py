"""Dashboard analyses. Each takes the fact table or a mart as a DataFrame, materialized or not."""
