"""Writers: message logs, stored history, keyed serving tables, marts and exports."""
