"""Jobs that load records into the warehouse and sync its replica."""
