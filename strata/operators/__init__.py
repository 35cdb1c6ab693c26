"""DataFrame operators: as-of reads, version lists, interval joins, JSON diff,
document checks, reconciliation and result reports."""
