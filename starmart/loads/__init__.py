"""Jobs that modify warehouse tables. Each takes a transaction as its first argument; run it with `Warehouse.run`."""
