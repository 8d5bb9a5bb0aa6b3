"""End-to-end jobs: preparation, marts, reports, rollups, checks and generation."""
