"""End-to-end batch jobs: loads, exports and table maintenance."""
