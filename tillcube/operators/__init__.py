"""DataFrame-to-DataFrame operators: warehouse load, OLAP, dashboard, reports,
operational lists, order and loyalty rules, stock and master-data changes."""
