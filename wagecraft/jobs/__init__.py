"""End-to-end jobs that read the inputs and write tables, reports, models and exports."""
