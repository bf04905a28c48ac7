"""DataFrame-to-DataFrame operators: records, merges, ladders, pricing, reports."""
