"""Jobs: open the tables under a folder, run operators, write snapshots."""
