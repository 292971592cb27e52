"""The retailer's batch jobs, each a transform plus a query over a folder of tables."""
