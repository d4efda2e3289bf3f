"""Support reports on requesters, topics, workload and resolution times."""
