"""Multi-stage pipelines: end-to-end audits and incremental batch loads."""
