"""End-to-end jobs: extract, import, publish, listing and audit."""
