"""Input table readers and storage formats for job outputs."""
