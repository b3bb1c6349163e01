"""Jobs that write tables to a `TableStore`. Each can be safely interrupted and rerun."""
