"""Read-only audits of releases, buckets, uploads and the CDC topic."""
