"""Table builders: staging, warehouse (dimensions and facts), marts, reports and checks."""
