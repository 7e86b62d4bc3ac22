"""DataFrame operators: staging, requester resolution, enrichment, marts, checks and reports."""
