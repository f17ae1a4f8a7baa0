"""DataFrame operators: per-group winners and maxima, reconciliation checks,
positional set and bag operations, ordered numbering, and size-checked
broadcasting."""
