"""End-to-end jobs that read their inputs and publish files to an output directory."""
