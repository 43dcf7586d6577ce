"""Change history between consecutive stored model versions (*snapshots*)."""
