"""Generic DataFrame operators: snapshots, attribution joins, reconciliation, checks,
history analytics and change-feed application. Column names are parameters."""
