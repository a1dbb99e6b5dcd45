"""Generic DataFrame operators: top-1 per group, interval joins, checked lookups, panels, materialising."""
