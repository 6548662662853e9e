"""Generic keyed-table operators: joins, merges, ids, windows and checks."""
